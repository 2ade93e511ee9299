"""Line deduplication against a comparison of all passages."""

from __future__ import annotations

import random

from livetally.llm import line_dedup


def without_repeats(texts: list[str | None], least: int = 5) -> list[str | None]:
    """Delete every run of lines with ``least`` words or more that stands earlier, by comparing all runs."""
    seen, found = set(), []
    for text in texts:
        if text is None:
            found.append(None)
            continue
        lines = [line for line in text.split("\n") if line.strip(" ")]
        names = [line.strip(" ") for line in lines]
        gone = set()
        for start in range(len(names)):
            for end in range(start + 1, min(len(names), start + 2 * least) + 1):
                run = tuple(names[start:end])
                if sum(len(name.split()) for name in run) >= least:
                    if run in seen:
                        gone.update(range(start, end))
                    seen.add(run)
        found.append("\n".join(line for at, line in enumerate(lines) if at not in gone).strip(" ") if gone else text)
    return found


def test_all_repeated_passages_go(spark):
    draw = random.Random(7)
    long = [f"made up line {n} with over five words" for n in range(6)]
    short = [f"s{n}" for n in range(4)] + ["two words", "a     b", "   padded  "]
    made = ["\n".join(draw.choice(long if draw.random() < 0.3 else short) for _ in range(draw.randint(1, 9))) for _ in range(150)]
    made += [None, "", " ", "\n\n", "a      b", "a      b", "x\ny\nz", "x\ny\nz"]
    rows = spark.createDataFrame(list(enumerate(made)), "doc_id long, text string")
    found = {r.doc_id: r.text for r in line_dedup.drop_repeated_lines(rows).collect()}
    expected = without_repeats(made)
    wrong = [k for k in range(len(made)) if found[k] != expected[k]]
    assert not wrong, [(k, made[k], found[k], expected[k]) for k in wrong[:3]]
