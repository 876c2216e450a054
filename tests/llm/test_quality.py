"""Quality statistics against plain Python, and the cascade's independence of order."""

from __future__ import annotations

import random
import re

from caseledger.llm import quality

SCHEMA = "doc_id long, text string, n_words string, rejected_by string"


def plain_statistics(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    seen, again = set(), 0
    for line in text.split("\n"):
        if re.search(r"[^\x20\x09-\x0D]", line):
            again += line in seen
            seen.add(line)
    windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    repeated = {j for i, w in enumerate(windows) if windows.count(w) > 1 for j in range(i, i + 5)}
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), again, len(repeated)


def rows():
    rng = random.Random(8)
    texts = []
    for _ in range(150):
        pool = [rng.choice(["a", "été", "# of", "b|c", "\x1c", "漢字\x85x", "long" * 9, "\n", "\n\n", " \t", "x\r\n"]) for _ in range(6)]
        texts.append("".join(rng.choice(pool) + " " * rng.randrange(2) for _ in range(rng.randrange(80))))
    texts += [None, "", "\n", "same line\nsame line\n same line", "one two three four five six seven eight nine ten eleven"]
    data = [(i, t, "a", "b") for i, t in enumerate(texts)]
    return [*data, data[0], (None, "no id", None, None)]


def test_statistics_and_order(spark):
    data = rows()
    table = spark.createDataFrame(data, SCHEMA)
    found = quality.judge(table).collect()
    assert sorted((tuple(r)[:6] for r in found), key=str) == sorted(((d[0], *plain_statistics(d[1])) for d in data), key=str)
    kept = sorted((r[0] for r in found if r.rejected_by is None), key=str)
    reverse = quality.judge(table, quality.RULES[::-1]).where("rejected_by is null").collect()
    assert kept == sorted((r[0] for r in reverse), key=str)
    assert sorted(str(tuple(r)) for r in quality.keep_good(table).collect()) == sorted(str(d) for d in data if d[0] in kept)
    assert max(i for i in kept if i is not None) == 154


def test_cheap_selective_rule_goes_first(spark):
    table = spark.createDataFrame([(i, "word " * 200, "", "") for i in range(200)], SCHEMA)
    never = quality.Rule("never", lambda t: quality.repeated_words(t) < 0)
    always = quality.Rule("always", lambda t: quality.count_bytes(t, "w") > 0)
    assert [r.name for r in quality.order_rules(table, [never, always])] == ["always", "never"]


def test_empty_table(spark):
    assert quality.judge(spark.createDataFrame([], SCHEMA)).collect() == []


def test_scripts_without_spaces_have_no_long_words():
    rng = random.Random(3)
    line = lambda first, n: "".join(chr(first + rng.randrange(n)) for _ in range(80))
    # Made-up paragraphs of random letters: Chinese, Japanese, Thai, and Latin and Cyrillic without word breaks.
    texts = ["\n".join(line(*letters) for _ in range(12)) for letters in ((0x4E00, 5000), (0x3041, 80), (0x0E01, 46), (97, 26), (0x0430, 32))]
    found = quality.first_rejection(quality.pa.array(texts), quality.RULES)
    assert [quality.RULES[i].name if i >= 0 else None for i in found] == [None, None, None, "long_words", "long_words"]
