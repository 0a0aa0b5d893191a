"""Archives, article extraction and nearest vectors on small made-up rows."""

from __future__ import annotations

import base64
import hashlib
import time

import numpy as np

from marketlens.llm import captures
from marketlens.llm.articles import extract_articles, main_text
from marketlens.llm.nearest_vectors import nearest_vectors
from marketlens.llm.store import shared_folder


def test_archives_are_read_back_through_the_index(spark):
    rows = [(i, f"https://h{i % 7}.Example.org/p/{i}?q={i}#top", f"<p>é {i}</p>" * i) for i in range(2500)]
    rows += [(3000, None, None), (3001, "http://[broken", "<p>é 1</p>"), (None, "http://x.org/\n", "none"), (3002, rows[5][1], "again")]
    pages, folder = spark.createDataFrame(rows, "page_id long, url string, html string"), shared_folder(spark, "archive-test")
    index = captures.build_index(captures.write_archives(pages, folder), f"{folder}/index")
    found = {r["page_id"]: r for r in captures.read_records(captures.look_up(index, pages)).collect()}
    assert len(found) == len(rows)
    for page_id, _, html in rows:
        data = (html or "").encode()
        assert found[page_id]["payload_bytes"] == len(data)
        assert found[page_id]["payload_digest"] == base64.b32encode(hashlib.sha1(data).digest()).decode()
    assert (found[3001]["record_type"], found[3001]["refers_to"]) == ("revisit", 1)
    assert (found[3000]["record_type"], found[3000]["refers_to"]) == ("revisit", 0)  # both are empty
    one = captures.look_up(index, pages.filter("page_id = 5").select("url")).collect()
    assert sorted(r["page_id"] for r in one) == [5, 3002]


def test_main_text_of_pages():
    body = "<h1>Head &amp; tail</h1><p>First   part<br>goes on.<p>Second"
    menu = "<nav><a href=/>Home</a></nav><div class='cookie-notice'>We use cookies</div>"
    after = "<section id=comments><p>" + "I disagree with all of this. " * 9 + "</p></section><footer>&copy; x</footer>"
    wanted = "Head & tail\n\nFirst part goes on.\n\nSecond"
    assert main_text(f"<body>{menu}<article>{body}</article>{after}") == wanted
    long = "<p>" + "A sentence of the article. " * 5 + "</p>"
    links = "<div>" + "".join(f"<p><a href=/{i}>A link with a rather long text {i}</a></p>" for i in range(9)) + "</div>"
    assert main_text(f"{links}<div>{long * 2}</div>{links}").count("A sentence") == 10
    assert "A link" not in main_text(f"{links}<div>{long * 2}</div>{links}")
    assert main_text(None) == main_text("") == main_text("<script>x</script>") == ""


def test_wrappers_named_like_asides_keep_their_text():
    text = "<h1>Title</h1>" + "<p>A sentence of the article, long enough to count.</p>" * 8
    wanted = "\n\n".join(["Title"] + ["A sentence of the article, long enough to count."] * 8)
    menu, notice = "<nav><a href=/>Home</a></nav>", "<div>" + "Opening hours of the office. " * 4 + "</div>"
    side = "<div class=sidebar><p>Some words about the author of this page.</p></div>"
    talk = "<div id=comments>" + "<p>I disagree with all of this, as I said before.</p>" * 30 + "</div>"
    for start, end in (("<div class='site right-sidebar'>", "</div>"), ("<div id=content-sidebar-wrap>", "</div>"), ("<form action=/>", "</form>"),
                       ("<form><div class=has-comments>", "</div></form>"), ("<main><div class=with-menu>", "</div></main>")):
        assert main_text(f"<body>{menu}{start}{menu}{text}{side}{end}<footer>x</footer>") == wanted
        assert main_text(f"<body>{start}{text}{talk}{end}") == wanted
    assert main_text(f"<body>{notice}<div class=right-sidebar>{text}</div>").endswith(wanted)
    assert main_text(f"<body>{text}{talk}") == wanted


def test_articles_keep_one_row_per_page(spark):
    pages = spark.createDataFrame([(1, "u", None, "x"), (1, "u", "<p>a</p>", "x")], "page_id long, url string, html string, text string")
    assert sorted(tuple(r) for r in extract_articles(pages, ["page_id", "text"]).collect()) == [(1, "", 0), (1, "a", 1)]
    assert extract_articles(pages.limit(0), ["page_id"]).count() == 0


def test_nearest_vectors_recall(spark):
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(3000, 16)) * rng.uniform(0.5, 1.5, (3000, 1))
    vectors[1000:2000] = vectors[7]  # a third of the rows hold one vector
    rows = [(i, v) for i, v in enumerate(vectors.tolist())]
    odd = [(9000, None), (9001, [0.0] * 16), (9002, [None] * 16), (9003, [float("nan")] * 16), (9004, [float("inf")] * 16), rows[7]]
    df = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    found = nearest_vectors(df, df.filter("vec_id % 20 = 0")).toPandas()
    hits = 0
    for query, part in found.groupby("query_id"):
        scores = vectors @ vectors[query]
        scores[query] = -np.inf
        best = np.lexsort((np.arange(3000), -scores.round(9)))[:20]
        hits += len(set(best) & set(part.vec_id))
        assert sorted(part["rank"]) == list(range(1, 21)) and np.allclose(part.score, scores[part.vec_id])
    assert found.query_id.nunique() == 150 and hits / 3000 >= 0.95
    assert nearest_vectors(df.limit(0), df.limit(0)).count() == 0


def test_comments_and_sidebars_made_of_articles_go():
    text = "<h1>Title</h1>" + "<p>A sentence of the article, long enough to count.</p>" * 4
    wanted = "\n\n".join(["Title"] + ["A sentence of the article, long enough to count."] * 4)
    comment = "<article class=comment-body><p>" + "I disagree with all of this, as I said before. " * 4 + "</p></article>"
    teaser = "<article><h2>Another page</h2><p>" + "What you could read there instead of this. " * 4 + "</p></article>"
    for before, after in (("", f"<div id=comments>{comment * 9}</div>"), (f"<aside>{teaser * 2}</aside>", f"<aside>{teaser}</aside><footer>x</footer>"),
                          ("", f"<section class='comments'><ol><li>{comment}<li>{comment}</ol></section>"), ("<nav><a href=/>Home</a>", "")):
        assert main_text(f"<body>{before}<article>{text}</article>{after}</body>") == wanted


def test_broken_pages_take_time_in_proportion():
    start = time.process_time()
    assert main_text("<p>" + "Words before the broken part of this page. " * 3 + "<a " * 200_000).startswith("Words before")
    assert time.process_time() - start < 5


def test_recall_beside_a_huge_vector_and_other_lengths(spark):
    rng = np.random.default_rng(4)
    vectors = rng.normal(size=(2000, 16))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    vectors[5] *= 1e6
    rows = [(i, v) for i, v in enumerate(vectors.tolist())] + [(5000, [1.0] * 3), (5001, [1e200] + [0.0] * 15)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = nearest_vectors(df, df.filter("vec_id % 20 = 0")).toPandas()
    every = np.vstack([vectors, rows[-1][1]])
    hits = 0
    for query, part in found.groupby("query_id"):
        scores = every @ vectors[query]
        scores[query] = -np.inf
        best = np.argsort(-scores)[:20]
        hits += len({5001 if i == 2000 else i for i in best.tolist()} & set(part.vec_id))
    assert found.query_id.nunique() == 100 and hits / 2000 >= 0.95
