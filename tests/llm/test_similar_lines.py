"""Lines close to the limit of similarity are told apart exactly, whatever their length."""

import random

from clickpath.llm.line_dedup import remove_repeated_lines


def shingles(line):
    words = line.split()
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))}


def test_lines_near_the_limit(spark):
    # Made up for the test: lines of 4 to 40 shingles, each followed by versions with words cut off, added or replaced.
    pick = random.Random(11)
    lines = []
    for size in range(8, 45):
        words = [f"w{pick.randrange(3000)}" for _ in range(size)]
        lines += [words, words[1:], words[: -max(1, size // 6)], [*words, *(f"x{k}" for k in range(size // 5))], [*words[:-2], "other", words[-1]], words]
    pick.shuffle(lines)
    texts = ["\n".join(map(" ".join, lines[i : i + 6])) for i in range(0, len(lines), 6)]

    seen, expected = [], {}
    for i, text in enumerate(texts):
        kept = []
        for line in text.split("\n"):
            own = shingles(line)
            if not any(100 * len(own & other) >= 80 * len(own | other) for other in seen):
                kept.append(line)
            seen.append(own)
        expected[i] = "\n".join(kept)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {r.doc_id: r.text for r in remove_repeated_lines(docs).collect()} == expected
