"""Text operators against slow versions, on small made-up rows with odd ones among them."""

import random
from collections import Counter

import pandas as pd
import pytest
from pyspark.sql import functions as F

from payguard.llm import decontamination, line_dedup, ngram_join, personal_data, url_filter
from payguard.functions.graph import components
from payguard.llm.storage import stored_from_texts
from tests.llm import brute

DOCS = "doc_id long, text string, root string, n int, words string"


def frame(spark, texts, first=0):
    """Documents with further columns whose names the operators use themselves."""
    return spark.createDataFrame([(first + i, t, "r", 1, "w") for i, t in enumerate(texts)], DOCS)


def sentence(rng, size, vocabulary=400):
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(size))


def linked(texts, percent=80):
    sets = []
    for text in texts:
        words = (text or "").encode().lower().split()
        sets.append({tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    root = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and 100 * len(a & b) >= percent * len(a | b):
                old, new = max(root[i], root[j]), min(root[i], root[j])
                root = [new if r == old else r for r in root]
    return [len(s) for s in sets], root


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(3)
    out = [None, "", " \n\t", "one", "ONE", "one two three four", "É é", "Long " * 30_000]
    shared = sentence(rng, 40)
    for _ in range(12):
        words = sentence(rng, 70).split()
        out.append(" ".join(words))
        for _ in range(6):
            copy = list(words)
            for _ in range(rng.randrange(4)):
                copy[rng.randrange(len(copy))] = "edit%d" % rng.randrange(99)
            out.append(" ".join(copy))
    return out + [f"{sentence(rng, 50)} {shared}" for _ in range(20)] + [shared, shared.upper()]


def test_near_duplicates_equal_all_pairs(spark, texts):
    sizes, roots = linked(texts)
    got = ngram_join.near_duplicates(frame(spark, texts)).collect()
    assert sorted((r.doc_id, r.n_shingles, r.component_id) for r in got) == list(zip(range(len(texts)), sizes, roots))


def test_near_duplicates_of_no_rows_and_null_ids(spark):
    assert ngram_join.near_duplicates(frame(spark, [])).count() == 0
    rows = spark.createDataFrame([(None, "a b c d e f"), (7, "a b c d e f"), (7, "a b c d e f"), (None, None)], "doc_id long, text string")
    assert Counter(map(tuple, ngram_join.near_duplicates(rows).collect())) == Counter(
        [(None, 2, 7), (7, 2, 7), (7, 2, 7), (None, 0, None)])


def test_components_of_chains_and_stars(spark):
    chain = [(i, i + 1) for i in range(40)] + [(100, k) for k in range(101, 160)] + [(5, 5), (None, 3)]
    got = {r.node: r.root for r in components(spark.createDataFrame(chain, "a long, b long")).collect()}
    assert got == {i: 0 for i in range(1, 41)} | {k: 100 for k in range(101, 160)}


def test_later_copies_of_lines_go(spark):
    line, other = "the first of these lines is here twice", "another line that nobody else has got"
    docs = frame(spark, [f"{line}\n{other}\nshort one", f"short one\n{line.upper()}\nits own line of six words", None, "", line])
    got = {r.doc_id: r for r in line_dedup.without_repeated_lines(docs).collect()}
    assert [got[i].text for i in range(5)] == [f"{line}\n{other}\nshort one", "its own line of six words", None, "", ""]
    assert [got[i].n_removed for i in range(5)] == [0, 2, 0, 0, 1]
    assert line_dedup.without_repeated_lines(frame(spark, [])).count() == 0


def test_later_copies_of_short_lines_go(spark):
    docs = frame(spark, ["All rights reserved.\n\nMenu\none two three four", "all  rights reserved.\n\nMenu \none two three",
                         "Menu\nMenu", "one two three four five\none two three four"])
    got = {r.doc_id: r for r in line_dedup.without_repeated_lines(docs).collect()}
    assert [got[i].text for i in range(4)] == ["All rights reserved.\n\nMenu\none two three four", "\none two three", "", "one two three four five"]
    assert [got[i].n_removed for i in range(4)] == [0, 2, 2, 1]


def test_rows_with_null_or_repeated_ids_keep_their_own_lines(spark):
    copied, own = "the first of these lines is here twice", "this line of seven words is unique"
    rows = [(None, f"{own} a\n{copied}", 1, 2), (None, f"{copied}\n{own} b", 3, 4), (7, f"x\n{copied}", 5, 6), (7, f"y\n{own} but much longer than others", 7, 8)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, _id int, row int").coalesce(1)
    got = line_dedup.without_repeated_lines(docs).collect()
    assert {(r.doc_id, r.text, r._id, r.row) for r in got} == {
        rows[0], (None, f"{own} b", 3, 4), (7, "x", 5, 6), rows[3]}


def test_repeated_lines_equal_a_loop_over_all_earlier_lines(spark):
    rng = random.Random(11)
    lines = [sentence(rng, n) for n in (3, 8, 9, 14, 20, 34, 60, 200)]
    for _ in range(150):
        line = rng.choice(lines).split()
        at = rng.choice([0, len(line) - 1, rng.randrange(len(line))])
        line[at:at + rng.randrange(2)] = [f"w{rng.randrange(400)}"] * rng.randrange(1, 3)
        lines.append(" ".join(line))
    # Only the first and third are alike, and the second and third: the second stays.
    chain = [f"c{i}" for i in range(30)]
    lines += [" ".join(chain[:25]), " ".join(chain[4:29]), " ".join(chain[2:27]), "", " \t", "Two  words", "two words"]
    texts = ["\n".join(lines[i:i + 7]) for i in range(0, len(lines), 7)] + [None, ""]
    got = {r.doc_id: r for r in line_dedup.without_repeated_lines(frame(spark, texts)).collect()}
    want = brute.without_repeated_lines(texts)
    assert [got[i].text for i in range(len(texts))] == want
    assert chain[4] + " " + chain[5] in " ".join(t or "" for t in want)


def test_benchmark_windows_equal_a_scan(spark, texts):
    rng = random.Random(5)
    items = [(i, sentence(rng, n)) for i, n in enumerate((30, 12, 10, 3, 1))] + [(8, ""), (9, None), (10, "Zwölf, Äpfel!")]
    items.append((11, items[0][1]))
    docs = [f"{sentence(rng, 20)} {items[0][1][9:90].upper()}, {items[2][1]}", "zwölf äpfel", "zwölf Äpfel", items[3][1] * 2, *texts[:7], texts[10]]
    got = decontamination.contamination(frame(spark, docs), spark.createDataFrame(items, "item_id long, text string")).collect()
    want = brute.contaminated(docs, items)
    assert [(r.n_words, r.n_hit, r.item_ids) for r in sorted(got, key=lambda r: r.doc_id)] == want
    none = decontamination.contamination(frame(spark, docs), spark.createDataFrame([], "item_id long, text string"))
    assert none.agg(F.count("*"), F.sum("n_hit")).first() == (len(docs), 0)


def test_personal_data_equals_plain_patterns(spark):
    # All addresses and numbers are made up for the test.
    texts = [None, "", "write a@b.example, x_y@c.example.org_z@d.example or @e.example", "1.2.3.4.5.6.7.8 and 256.1.1.1 or 0001.02.3.4",
             "card 4111 1111 1111 1111, 4111-1111-1111-1112, 4111  1111 1111 1111 1", "é +1 (555) 010-9999 or +49 30 1", "9" * 20 + " " + "a" * 50_000,
             "pay to GB82 WEST 1234 5698 7654 32 not GB83 WEST 1234 5698 7654 32", "a." * 5_000 + "@b" + ".c" * 5_000]
    got = {r.doc_id: r.found for r in personal_data.personal_data(frame(spark, texts)).collect()}
    for i, text in enumerate(texts):
        assert [f"{s.kind}:{s.start}:{s.end}" for s in got[i] if s.kind != "iban"] == brute.personal(text)
    assert [texts[7][s.start:s.end] for s in got[7] if s.kind == "iban"] == ["GB82 WEST 1234 5698 7654 32"]
    assert all(0 <= s.score <= 1 for found in got.values() for s in found)


def test_bank_numbers_end_before_the_next_word(spark):
    # The numbers are published examples or made up for the test.
    numbers = ["ES91 2100 0418 4502 0005 1332", "BE68 5390 0754 7034", "AT61 1904 3002 3457 3201", "PL61 1090 1014 0000 0712 1981 2874",
               "NO93 8601 1117 947", "DE89370400440532013000", "MT84 MALT 0110 0001 2345 MTLC AST0 01S"]
    texts = [f"{n} {after}" for n in numbers for after in ("BIC X", "EUR 50", "2024", "A", "", numbers[0])]
    got = {r.doc_id: r.found for r in personal_data.personal_data(frame(spark, texts)).collect()}
    for i, text in enumerate(texts):
        found = [text[s.start:s.end] for s in got[i] if s.kind == "iban"]
        assert found == [numbers[i // 6]] + [numbers[0]] * (i % 6 == 5)


def test_url_rules_equal_a_scan(spark):
    urls = [None, "", "no scheme.net/", "http://A.Net/x", "https://example.net/en/1?q=/de/", "https://a.example.net/en", "x://my.example.com/de/#t",
            "x://notexample.com/de/", "http://b.org/fr/", "http://org", "http://m.casino-win.example.com/a", "http://casinos.example.com/", "a://b://c.net/"]
    pages = spark.createDataFrame([(i, u, "h") for i, u in enumerate(urls)], "page_id long, url string, host string")
    rules = url_filter.rule_table(spark, url_filter.SITE_RULES, url_filter.BLOCKED_HOST_WORDS)
    got = {r.page_id: r for r in url_filter.url_verdicts(pages, rules).collect()}
    for i, url in enumerate(urls):
        rule, verdict = brute.site_rule(url, url_filter.SITE_RULES)
        assert (got[i].host, got[i].path, got[i].rule) == (*brute.address(url), rule)
        assert got[i].verdict == (verdict or ("block" if i == 10 else "allow"))


def test_many_addresses_in_one_text(spark):
    # Addresses made up for this test.
    text = " ".join(f"user{i}@example.org, 10.0.{i % 300}.1;" for i in range(1500))
    found = personal_data.personal_data(frame(spark, [text, None])).orderBy("doc_id").collect()
    assert [f"{s.kind}:{s.start}:{s.end}" for s in found[0].found] == brute.personal(text)
    assert found[1].found == []


def test_tasks_get_few_texts_at_a_time(spark):
    """Long texts must not fill a worker's memory, whatever number of rows other tables use."""
    seen = "spark.sql.execution.arrow.maxRecordsPerBatch"
    usual = spark.conf.get(seen)

    def sizes(frames):
        for f in frames:
            yield f.assign(n=len(f))[["n"]]
    made = frame(spark, ["some words"] * 5_000).coalesce(1).mapInPandas(sizes, "n long")
    assert stored_from_texts(made, "sizes").agg(F.max("n"), F.count("*")).first()[:] == (1_000, 5_000)
    assert spark.conf.get(seen) == usual


def test_line_sets_of_many_texts_stay_small():
    """A worker holds the shingles of about a million characters, not of its whole input."""
    frames = iter([pd.DataFrame({"row": range(300), "text": ["x" * 10_000] * 300})])
    assert max(sum(map(len, texts)) for _, texts in line_dedup._chunks(frames)) <= 1_000_000
