"""Text operators on small made-up rows, against plain code, round trips and held-out rows."""

import json
import os
import random
import re

import pytest
from pyspark.sql import functions as F

from loglode.llm import (chat_format, decontamination, html_text, language_id, line_dedup, mixing, near_duplicates,
                         quality_rules, token_counts, warc)

DOCS = "doc_id long, text string, source string, kept string, copy int"
RNG = random.Random(5)
WORDS = ["".join(RNG.choices("abcdefghij", k=6)) for _ in range(400)]


def prose(n):
    return " ".join(RNG.choices(WORDS, k=n))


def docs(spark, texts):
    """Documents 1, 2, ... with a column whose name clashes with a result's."""
    return spark.createDataFrame([(k, t, "a", "old", 9) for k, t in enumerate(texts, 1)], DOCS)


ODD = [None, "", " \n\t ", "word", "x" * 50_000, "one two\n" * 3000]


def test_near_duplicates_link_copies_and_nothing_else(spark):
    base = prose(300).split()
    near = list(base)
    near[40], near[200] = "changed", "words"
    texts = [" ".join(base), " ".join(near), " ".join(base).upper(), prose(300), *ODD, "word"]
    got = {r["doc_id"]: r for r in near_duplicates.near_duplicates(docs(spark, texts)).collect()}
    assert [got[k]["component_id"] for k in range(1, 12)] == [1, 1, 1, 4, 5, 6, 7, 8, 9, 10, 8]
    assert got[5]["n_shingles"] == 0 and got[8]["n_shingles"] == 1 and got[5]["kept"] and not got[11]["kept"]
    assert near_duplicates.near_duplicates(docs(spark, texts).limit(0)).count() == 0


@pytest.mark.parametrize("node_size", [near_duplicates.NODE_SIZE, 60])
def test_near_duplicate_groups_equal_a_comparison_of_all_pairs(spark, monkeypatch, node_size):
    """Groups of made-up texts around the threshold, whole and with nodes so small that one group is divided."""
    monkeypatch.setattr(near_duplicates, "NODE_SIZE", node_size)
    rng = random.Random(3)
    texts = []
    for group in range(31):
        base = rng.choices(WORDS, k=120)
        for _ in range(100 if group == 30 else 6):
            words = list(base)
            for at in rng.sample(range(120), rng.randint(2, 8)):
                words[at] = rng.choice(WORDS)
            texts += [" ".join(words), " ".join([*words[:-1], "end"])]
    sets = [{tuple(w[k:k + 2]) for k in range(len(w) - 1)} for w in map(str.split, texts)]
    group = list(range(len(texts)))
    for a, x in enumerate(sets):
        for b in range(a):
            if group[a] != group[b] and len(x & sets[b]) >= 0.8 * len(x | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
    got = near_duplicates.near_duplicates(docs(spark, texts), shingle_words=2).orderBy("doc_id").collect()
    assert [r["component_id"] - 1 for r in got] == group and 40 < len(set(group)) < 500


def test_repeated_and_nearly_repeated_lines_go(spark):
    line = prose(14)
    words = line.split()
    texts = [f"{line}\nkeep", " ".join([*words[:5], "other", *words[6:]]) + "\nkeep",
             " ".join(words[:7] + words[8:]), f"{prose(12)}\n{line}", *ODD[:4]]
    got = {r["doc_id"]: r for r in line_dedup.drop_repeated_lines(docs(spark, texts)).collect()}
    assert got[1]["text"] == texts[0] and got[2]["text"] == "keep" and got[3]["text"] == ""
    assert got[4]["text"] == texts[3].split("\n")[0] and got[4]["n_dropped"] == 1
    assert [got[k]["text"] for k in range(5, 9)] == ODD[:4]


def test_near_lines_equal_a_comparison_of_all_pairs(spark):
    """Lines one and two random edits from a few originals (made up), with words that repeat."""
    rng = random.Random(8)
    lines = []
    for _ in range(12):
        base = rng.choices("abcdefgh", k=rng.randint(9, 14))
        for _ in range(25):
            line = list(base)
            for _ in range(rng.choice([0, 1, 1, 2])):
                at, word = rng.randrange(len(line)), rng.choice("abcdefghxyz")
                line[at:at + rng.randint(0, 1)] = [word] if rng.random() < 0.7 else []
            lines.append(line)
    rng.shuffle(lines)
    got = {r["doc_id"]: r["n_dropped"] for r in line_dedup.drop_repeated_lines(docs(spark, map(" ".join, lines))).collect()}
    want = {k: int(any(a == b or max(len(a), len(b)) >= line_dedup.MIN_NEAR_WORDS and line_dedup.one_edit_apart(a, b)
                       for a in lines[:k - 1])) for k, b in enumerate(lines, 1)}
    assert got == want and 50 < sum(want.values()) < 290


@pytest.mark.parametrize("a, b, near", [("a b c", "a b c", True), ("a b c", "a x c", True), ("a b c", "a c", True),
                                        ("a b c", "b c d", False), ("a", "a b c", False), ("", "a", True)])
def test_one_edit_apart(a, b, near):
    assert line_dedup.one_edit_apart(a.encode().split(), b.encode().split()) is near


def test_quality_figures_and_verdict(spark):
    good = ". ".join(prose(12).capitalize() for _ in range(8)) + "."
    texts = [good, good + "\n" + "\n".join(["HOME | NEWS | ABOUT | LOGIN | MORE"] * 60), "so it goes " * 40, *ODD]
    got = [r for r in quality_rules.quality(docs(spark, texts)).orderBy("doc_id").collect()]
    assert [r["kept"] for r in got[:3]] == [True, False, False]
    assert got[0]["clean_text"] == good and got[1]["clean_text"] == good and got[1]["n_dup_lines"] == 59
    assert got[2]["n_repeat_words"] == 120 and got[3]["n_words"] == 0 and not got[3]["kept"]
    assert quality_rules.quality(docs(spark, texts)).where("kept").count() == 1


def test_an_id_with_two_texts_joins_their_copies(spark):
    a, b = prose(60), prose(60)
    rows = [(4, a), (2, a), (3, b), (7, b), (9, a), (9, b), (5, prose(60)), (None, a)]
    got = near_duplicates.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r["doc_id"] or 0, r["component_id"], r["kept"]) for r in got) == [
        (0, None, True), (2, 2, True), (3, 2, False), (4, 2, False), (5, 5, True), (7, 2, False), (9, 2, False), (9, 2, False)]


def test_menus_of_any_language_go_and_prose_stays(spark):
    menus = ["Startseite\nProdukte\nÜber uns\n\nKontakt\nImpressum\nWarenkorb", "Accueil\nNos produits\nContact\nPanier\nAide",
             "Inicio\nProductos\nQuiénes somos\nContacto\nAyuda", "Products\nOur team\nCareers\nPress\nContact"]
    proses = ["Der Zug kam spät an.\nWir warteten.\nEs regnete „sehr“.", "Le train est en retard.\nNous attendons !\nIl pleut.",
              "El tren llegó tarde.\n¿Por qué?\nLlovía.", "The train was late.\nWe waited.\nIt rained (a lot)."]
    headed = "A heading\n\nBy the author\n\n" + prose(30) + ".\n\nAnother heading\nPart two"
    texts = [f"{p}\n{m}\n{p}" for m, p in zip(menus, proses)] + [headed, *ODD]
    got = [r["clean_text"] for r in quality_rules.quality(docs(spark, texts)).orderBy("doc_id").collect()]
    assert got[:4] == [f"{p}\n{p}" if k else f"{p}\n\n{p}" for k, p in enumerate(proses)] and got[4] == headed

    # Against a plain loop over all stretches of fragments, on made-up line kinds.
    kinds = ["".join(RNG.choices("ffff_s", k=RNG.randint(0, 40))) for _ in range(300)]
    rows = spark.createDataFrame([(k,) for k in kinds], "kinds string").select("kinds", F.expr("sequence(0, 40)").alias("at")) \
        .select("kinds", F.transform("at", lambda i: quality_rules.in_menu(F.col("kinds"), i)).alias("menu")).collect()
    for r in rows:
        menu = {m.start() + k for m in re.finditer(r"f(?:_?f)*", r["kinds"]) if m[0].count("f") >= quality_rules.MENU_LINES
                for k, c in enumerate(m[0]) if c == "f"}
        assert {k for k, is_menu in enumerate(r["menu"]) if is_menu} == menu


def test_mixture_follows_the_weights(spark):
    rows = spark.range(20_000).select(F.col("id").alias("doc_id"), F.lit("x" * 9).alias("text"),
                                      F.when(F.col("id") % 10 == 0, "small").when(F.col("id") % 10 == 1, None).otherwise("large").alias("source"))
    got = {r["source"]: r["count"] for r in mixing.mix_sources(rows, {"small": 1, "large": 1}).groupBy("source").count().collect()}
    assert got.keys() == {"small", "large"} and all(abs(n - 10_000) < 500 for n in got.values())
    assert mixing.mix_sources(docs(spark, ODD)).columns.count("copy") == 1
    assert mixing.mix_sources(rows.limit(0)).count() == 0


def test_benchmark_items_are_found_with_other_values(spark):
    item = "When Tom walks 12 km in 3 hours and then another 12 km by bus, how far does he travel in all that day?"
    changed = item.replace("12", "40").replace(" 3 ", " 7 ")
    mixed = item.replace("12 km in", "41 km in")                # one value of the item, two in the text
    bench = spark.createDataFrame([(7, item), (8, item), (9, None), (10, "too short")], "item_id long, text string")
    texts = [f"{prose(30)}. {item} {prose(20)}", f"{prose(30)}. {changed} {prose(9)}", mixed, prose(80), *ODD]
    got = {(r["doc_id"], r["item_id"], r["verbatim"]) for r in decontamination.benchmark_matches(docs(spark, texts), bench).collect()}
    assert got == {(1, 7, True), (2, 7, False)}
    assert decontamination.benchmark_matches(docs(spark, texts), bench.limit(0)).count() == 0


def test_items_of_one_template_and_items_of_numbers_are_found(spark):
    form = "A farmer fills {} boxes with {} apples each and wants to know how many apples there are in total"
    series = "2, 4, 8, 16, 32, what comes next?"
    items = [form.format(k + 10, k + 50) for k in range(30)] + [series]
    bench = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    texts = [f"{prose(20)}. {items[3]}. {prose(20)}", f"{prose(9)} {series} {prose(9)}", series.replace("16", "17"), prose(60)]
    got = decontamination.benchmark_matches(docs(spark, texts), bench).collect()
    assert {(r["doc_id"], r["item_id"]) for r in got} == {(1, k) for k in range(30)} | {(2, 30)}
    assert [(r["doc_id"], r["item_id"]) for r in got if r["verbatim"]] in ([(1, 3), (2, 30)], [(2, 30), (1, 3)])


def test_token_counts_equal_the_library(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    texts = ["a b  c", " lead", "trail ", "it's  \n two\n lines", "x<|endoftext|> y", "é  ü 漢字 12345", prose(50), *ODD[:4]]
    encode = token_counts.load_tokenizer(path)
    got = [r["n_tokens"] for r in token_counts.token_counts(docs(spark, texts), path).orderBy("doc_id").collect()]
    assert got == encode([t or "" for t in texts])


def test_language_of_held_out_texts(spark, data_root):
    got = language_id.document_languages(spark, f"{data_root}/sf0.001").where("held_out")
    truth = spark.read.parquet(f"{data_root}/sf0.001/documents.parquet").select("doc_id", "lang")
    right = got.join(truth, "doc_id").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0]
    assert right > 0.95
    none = language_id.identify_languages(docs(spark, ["12 %"]), None).first()
    assert (none["lang_pred"], none["score"]) == ("und", 0.0)


def test_main_text_without_surroundings(spark):
    page = ("<html><head><title>t</title></head><body><header>Site</header><nav><a>Menu</a></nav><div class='top-ad'>Buy</div>"
            "<p>Printed on paper</p><div class=story><h1>Head &amp; line</h1><p>First <b>bold</b>\n part<br>goes on<p>Part {}</div>"
            "<div id=comments><p>Nice</p></div><script>var a='<p>no</p>'</script><footer>End</footer></body></html>")
    rows = [(k, "http://a.example/x", page.format(k)) for k in range(6)] + [(6, "not a url", None), (7, None, "<p>Alone")]
    got = {r["page_id"]: r["text"] for r in html_text.extract_text(
        spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    # What is the same on every page, here also the heading, belongs to the template.
    assert got[3] == "First bold part goes on\n\nPart 3"
    assert (got[6], got[7]) == ("", "Alone")


def texts_of_pages(spark, pages):
    """Main text of made-up pages of one host, with an input column named like the result."""
    rows = [(k, f"http://h.example/{k}", p, "old") for k, p in enumerate(pages)]
    got = html_text.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string, text string"))
    return [r["text"] for r in got.orderBy("page_id").collect()]


def test_names_of_the_page_frame_and_of_chapters_drop_no_article(spark):
    pages = ["<body class='right-sidebar'><p>Story one</p><div class='site-footer'>End</div></body>",
             "<article class='post has-comments'><p>Story two</p><section class=comments>Nice</section></article>",
             "<article><p>Story three</p><div class='related-work'><p>Earlier studies</p></div><div class=related>More</div></article>",
             "<div class='widget'><main><p>Story four</p></main></div><div class=x>Other</div>"]
    assert texts_of_pages(spark, pages) == ["Story one", "Story two", "Story three\n\nEarlier studies", "Story four"]


def test_only_the_template_tells_these_menus_from_articles(spark):
    stories = [prose(40) for _ in range(6)]
    page = "<div><p>Home</p><p>About our town</p></div>{}<div><p>{}</p></div><div><p>Call 555 for help</p></div>"
    pages = [page.format("<div><h2>Today</h2></div>" if k % 2 else "", s) for k, s in enumerate(stories)]
    assert texts_of_pages(spark, pages) == stories
    # The only page of a host, and copies of one article, show nothing constant.
    assert stories[0] in texts_of_pages(spark, pages[:1])[0]
    copies = [f"<div>{stories[0]}</div><section>Visitor {k}</section>" for k in range(6)]
    assert all(stories[0] in t for t in texts_of_pages(spark, copies))
    # A marked article keeps text that all pages share.
    signed = [f"<article id=post-{k}><p>{s}</p><p>By our staff</p></article>" for k, s in enumerate(stories)]
    assert texts_of_pages(spark, signed) == [f"{s}\n\nBy our staff" for s in stories]


def test_the_template_tells_boxes_marked_as_articles_from_the_article(spark):
    stories = [prose(40) for _ in range(6)]
    box = "<article class=club><h2>Reading club</h2><p>Meets every Monday</p></article>"
    for page in (f"<article><p>{{}}</p></article>{box}", f"<main><h2>Stories</h2>{box}<article><p>{{}}</p></article></main>"):
        assert texts_of_pages(spark, [page.format(s) for s in stories]) == stories
    # Copies of one story keep it, whatever stands beside it.
    copies = [f"<article><p>{stories[0]}</p></article><article><p>Visitor {k}</p></article>" for k in range(6)]
    assert texts_of_pages(spark, copies) == [f"{stories[0]}\n\nVisitor {k}" for k in range(6)]


def test_odd_pages(spark):
    deep = "<div>" * 20_000 + "deep text"
    assert texts_of_pages(spark, [None, "", "<p>", deep, "<p>" + "x " * 200_000, "no markup", "no markup"]) == [
        "", "", "", "deep text", ("x " * 200_000).strip(), "no markup", "no markup"]
    assert texts_of_pages(spark, []) == []


def test_layouts_and_marks_survive(spark):
    # Made-up chat turns, some of which hold strings that look like the template's own marks.
    marks = r"a </turn> <\/turn> <turn user> <\\turn b"
    records = [{"messages": [{"role": "user", "content": marks}, {"role": "assistant", "content": "hi"}]},
               {"instruction": "add", "input": "1 2", "output": "3"}, {"instruction": "add", "output": "3"},
               {"conversations": [{"from": "human", "value": "q"}, {"from": "gpt", "value": "a"}]}, {"other": 1}]
    rows = spark.createDataFrame([(k, json.dumps(r)) for k, r in enumerate(records)] + [(5, None), (6, "{")], "k int, record string")
    read = {r["k"]: r for r in chat_format.canonical_turns(rows).collect()}
    assert [read[k]["layout"] for k in range(7)] == ["messages", "instruction", "instruction", "dialogue", None, None, None]
    assert [tuple(t) for t in read[3]["turns"]] == [("user", "q"), ("assistant", "a")]
    said = spark.createDataFrame([("us>er%", marks), (None, None)], "role string, text string")
    got = [chat_format.read_turns(r["formatted"]) for r in chat_format.format_turns(said).collect()]
    assert got == [[("us>er%", marks)], [("", "")]]


def test_archive_round_trip(spark, scratch):
    body = "<p>" + "ä" * 100
    pages = spark.createDataFrame([(3, "u3", body), (1, "u1", body), (2, "u2", "tiny"), (4, "u4", "tiny"), (5, None, None)],
                                  "page_id long, url string, html string")
    warc.write_pages(pages, f"{scratch}/archive")
    rows = {r["record_id"]: r for r in warc.read_archive(spark, f"{scratch}/archive").collect()}
    assert rows["urn:page:3"]["record_type"] == "revisit" and rows["urn:page:3"]["refers_to"] == "urn:page:1"
    assert rows["urn:page:1"]["payload"].decode() == body and rows["urn:page:5"]["payload"] == b"" and len(rows) == 5
    only = warc.read_archive(spark, f"{scratch}/archive", payload=False).where("record_type = 'revisit'").collect()
    assert [(r["target_uri"], r["payload_bytes"], r["payload"]) for r in only] == [("u3", len(body.encode()), None)]


def test_short_items_and_names_at_sentence_starts_are_found(spark):
    items = spark.createDataFrame([(1, "Who wrote Hamlet?"), (2, "Tom has 3 apples. Tom buys 4 more. How many apples does Tom have now?")],
                                  "item_id long, text string")
    texts = ["some words before. Who wrote Hamlet? and after", "Anna has 5 apples. Anna buys 9 more. How many apples does Anna have now?",
             "Anna has 5 apples. Peter buys 9 more. How many apples does Anna have now?", prose(200)]
    got = {(r.doc_id, r.item_id, r.verbatim) for r in decontamination.benchmark_matches(docs(spark, texts), items).collect()}
    assert (1, 1, True) in got and (2, 2, False) in got and not {d for d, _, _ in got} & {4}


def test_a_second_archive_leaves_the_first(spark, scratch):
    pages = spark.createDataFrame([(1, "http://a", "x" * 200), (2, "http://b", "x" * 200)], "page_id long, url string, html string")
    warc.write_pages(pages, f"{scratch}/warc")
    warc.write_pages(pages.selectExpr("page_id + 10 as page_id", "url", "html"), f"{scratch}/warc")
    rows = warc.read_archive(spark, f"{scratch}/warc").collect()
    assert sorted((r.record_id, r.record_type) for r in rows) == [
        ("urn:page:1", "response"), ("urn:page:11", "response"), ("urn:page:12", "revisit"), ("urn:page:2", "revisit")]
    with pytest.raises(Exception, match="only added"):
        pages.select("url").write.format("warc").mode("overwrite").save(f"{scratch}/warc")


def test_short_and_unspaced_repeated_lines_go(spark):
    texts = [f"{prose(12)}\nRead the full story\n東京都の天気は晴れです\n\n{prose(9)}" for _ in range(4)]
    got = [r.text.split("\n") for r in line_dedup.drop_repeated_lines(docs(spark, texts)).orderBy("doc_id").collect()]
    assert len(got[0]) == 5 and all(len(lines) == 3 and lines[1] == "" for lines in got[1:])
