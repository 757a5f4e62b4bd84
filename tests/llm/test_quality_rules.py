"""Quality rules: counts against plain versions, thresholds that follow each source, odd rows."""

import random
import re
from collections import Counter

from orderlens.llm import quality_rules

SCHEMA = "doc_id long, text string, lang string, source string, kept string, n_words int"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def _sentence(rng, n, more=""):
    return " ".join("".join(rng.choices("aeinorst", k=rng.randint(2, 9))) + more for _ in range(n))


def _plain_counts(text):
    words, marked = WORD.findall(text), set()
    windows = Counter(zip(words, words[1:], words[2:]))
    for i, w in enumerate(zip(words, words[1:], words[2:])):
        marked |= {i, i + 1, i + 2} if windows[w] > 1 else set()
    lines = [x for x in text.split("\n") if WORD.search(x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(marked))


def test_counts_equal_a_plain_version():
    rng = random.Random(1)
    texts = ["", " \n\t", "a", "a a a a", "a b c a b c a", "x\n\nx\n x\nx", "é|ß <b> 中文 字 é|ß <b> 中文 字", "a\rb\x0bc\x0c\nd"]
    texts += ["".join(rng.choices("ab \n#", k=rng.randint(1, 300))) for _ in range(200)] + [_sentence(rng, 30_000)]
    for t in texts:
        assert quality_rules.count_text(t.encode())[:5] == _plain_counts(t)


def test_thresholds_follow_the_source(spark):
    """Tables of figures are normal in one source and junk in the others; small sources follow their language."""
    rng = random.Random(2)
    rows = [(i, _sentence(rng, 80), "en", f"s{i % 2}", "x", 1) for i in range(900)]
    rows += [(1000 + i, _sentence(rng, 80, " |"), "en", "tables", "x", 1) for i in range(250)]
    odd = [(2000, _sentence(rng, 80, " |"), "en", "s1", "x", 1), (2001, _sentence(rng, 80, " |"), "fr", None, "x", 1),
           (2002, None, None, None, None, None), (2003, "", "en", "s0", "x", 1), (2004, "too short", "en", "s0", "x", 1),
           (2005, "one two three " * 40, "en", "s0", "x", 1), (2006, _sentence(rng, 60), None, None, "x", 1), rows[0], rows[0]]
    got = quality_rules.judged_documents(spark.createDataFrame(rows + odd, SCHEMA).repartition(5)).collect()
    assert len(got) == len(rows + odd)
    dropped = {r.doc_id: (r.base_failed, r.fails) for r in got if not r.kept}
    assert set(dropped) == {2000, 2001, 2002, 2003, 2004, 2005}
    assert not dropped[2000][0] and "symbol_share" in dropped[2000][1] and dropped[2002][0]


def test_empty_and_all_failing_tables(spark):
    assert quality_rules.judged_documents(spark.createDataFrame([], SCHEMA)).count() == 0
    only = quality_rules.judged_documents(spark.createDataFrame([(1, "short", None, None, None, None)], SCHEMA)).collect()
    assert [(r.base_failed, r.kept) for r in only] == [(True, False)]


def test_registered_job(spark, tmp_path):
    rng = random.Random(3)
    data = [(i, _sentence(rng, 60), "en", "s", "x", 1) for i in range(30)]
    spark.createDataFrame(data, SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    got = {r.doc_id: r for r in quality_rules.rule_verdicts(spark, str(tmp_path)).collect()}
    for i, text, *_ in data:
        assert tuple(got[i])[1:6] == _plain_counts(text) and got[i].kept and not got[i].base_failed
