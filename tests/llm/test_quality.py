import random
import re

from rinklab.llm import quality


def brute_measures(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = {}
    for i in range(len(words) - 4):
        windows.setdefault(tuple(words[i : i + 5]), []).append(i)
    covered = {i + j for at in windows.values() if len(at) > 1 for i in at for j in range(5)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered))


def test_measures_match_brute_force(spark):
    rng = random.Random(3)
    vocabulary = ["a", "b", "the", "ü", "c$", "#", "日本", "x|y"]
    texts = ["".join(rng.choice(vocabulary[: rng.choice([2, 8])]) + rng.choice([" ", "\n", "  ", "\t", " \n ", "  "]) for _ in range(rng.choice([0, 3, 5, 9, 60, 400]))) for _ in range(120)]
    rows = [(i, t, "s") for i, t in enumerate([*texts, None, "", " \n\t ", "one two three four five one two three four five"])]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string")
    got = {r.doc_id: (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) for r in quality.judge(docs).collect()}
    assert got == {i: brute_measures(t) for i, t, _ in rows}


def sentence(rng, n=12):
    return " ".join("".join(rng.choice("abcdefghij") for _ in range(6)) for _ in range(n))


def test_boilerplate_pages_go_and_copied_pages_stay(spark):
    rng = random.Random(4)
    menu = sentence(rng, 20)
    rows = [(i, f"{sentence(rng, 40)}\n{menu}", "host") for i in range(60)]  # much text beside the menu
    rows += [(100 + i, f"{menu}  \n{sentence(rng, 1)}", "host") for i in range(30)]  # hardly more than the menu
    rows += [(200 + i, "copied " + "many times over but still one clean page of its own with words", "host") for i in range(50)]
    rows += [(300, menu, "elsewhere"), (301, sentence(rng, 30), None), (None, sentence(rng, 30), "host")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string").selectExpr("*", "1 as lines", "2 as host")
    kept = quality.keep_good(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {i for i, _, _ in rows if i is None or not 100 <= i < 200}


def test_boilerplate_limit_does_not_rise_with_the_host(spark):
    rng = random.Random(5)
    menu = sentence(rng, 20)
    rows = [(i, sentence(rng, 15), "large host") for i in range(400)]
    rows += [(1000 + i, f"{menu}\n{sentence(rng, 1)}", "large host") for i in range(21)]  # 5% of the host
    rows += [(2000 + i, f"{menu}\n{sentence(rng, 1)}", "other host") for i in range(20)]
    got = quality.judge(spark.createDataFrame(rows, "doc_id bigint, text string, source string")).collect()
    assert {r.doc_id for r in got if not r.kept} == set(range(1000, 1021))
    assert {r.boilerplate_chars for r in got} == {0, len(menu)}


def test_kept_pages_lose_their_boilerplate_lines(spark):
    rng = random.Random(6)
    own = {i: (sentence(rng, 30), sentence(rng, 30)) for i in range(30)}
    rows = [(i, f"{a}\n\nMenu {i} of the site\n{b}", "host", 7) for i, (a, b) in own.items()] + [(50, "x " + sentence(rng, 30), "host", 7)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string, n_chars int")
    kept = quality.keep_good(docs)
    assert kept.schema == docs.schema
    want = {i: (f"{a}\n\n{b}", len(a) + len(b) + 2) for i, (a, b) in own.items()} | {50: (rows[-1][1], 7)}
    assert {r.doc_id: (r.text, r.n_chars) for r in kept.collect()} == want


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id bigint, text string, source string")
    assert quality.judge(docs).count() == 0 and quality.keep_good(docs).count() == 0


def test_tables_keep_their_numbers(spark):
    menu = "Home Shop Contact"
    rng = random.Random(8)
    rows = [(i, f"{menu}\n{sentence(rng, 20)}\n{i % 3}\n12\n7,5\n12 kg {i}", "shop") for i in range(60)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string").selectExpr("*", "'x' as verdict", "1 as found", "2 as key")
    got = {r.doc_id: r.text for r in quality.keep_good(docs).collect()}
    assert got == {i: text.removeprefix(f"{menu}\n") for i, text, _ in rows}
    assert quality.keep_good(docs).columns == docs.columns
