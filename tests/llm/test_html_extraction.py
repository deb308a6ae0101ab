"""Test main text extraction on pages not seen in training. All pages here are synthetic."""

import html
import re
import subprocess
import sys
from functools import partial
from itertools import product

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark import cloudpickle
from pyspark.sql import functions as F

from caseload.llm import boosting, html_extraction, queries
from caseload.llm.html_layouts import generate_synthetic_pages
from caseload.llm.html_nodes import parse_pages
from caseload.sources import folder
from tests.llm.corpus import table
from tests.support import assert_rows_equal

TITLE = "Rivers rise in spring"
ARTICLE_PARAGRAPHS = [
    "The melt came early this year, and the lower town spent a week behind sandbags.",
    "Engineers say that the old weir held, although its eastern wall will need work before autumn.",
    "Short one.",
    "A meeting on the repairs is planned for next month, and residents may bring their questions.",
]
BODY = "".join(f"<p>{paragraph}</p>" for paragraph in ARTICLE_PARAGRAPHS)
LINKS = (
    "<ul>"
    + "".join(f'<li><a href="/{n}">Section {n}</a></li>' for n in range(5))
    + "</ul>"
)
READER_COMMENT = (
    "I have lived by that river for forty years, and I never saw it so high. Thank you."
)
LAYOUTS = {
    "semantic": f"""<header><h1>The Gazette</h1><nav>{LINKS}</nav></header>
        <main><article><h1>{TITLE}</h1>{BODY}<aside><p>{READER_COMMENT}</p></aside>
        <footer>Filed by the desk</footer></article><section id="comments">
        <article><p>{READER_COMMENT}</p></article><article><p>{READER_COMMENT}</p></article></section></main>
        <form><label>Email</label><button>Join</button></form><footer>{READER_COMMENT}</footer>""",
    "named": f"""<div id="cookie-bar">{READER_COMMENT}<button>OK</button></div>
        <div class="topMenu">{LINKS}</div><div class="layout has-sidebar">
        <div class="post-body"><h1>{TITLE}</h1>{BODY}<div class="sponsored">{READER_COMMENT}</div></div>
        <div class="sidebar"><p>{READER_COMMENT}</p></div></div>
        <div class="comment-list"><div><b>Sam</b><p>{READER_COMMENT}</p></div></div>
        <div id="foot">{READER_COMMENT}</div>""",
    "unnamed": f"""<div class="x1">{LINKS}</div><div class="x2">
        <div class="x3"><h1>{TITLE}</h1>{BODY}</div><div class="x4"><h3>More</h3>{LINKS}</div></div>
        <div class="x5">All rights reserved.</div>""",
    "table": f"""<table><tr><td>{LINKS}<td><h1>{TITLE}</h1>{BODY}
        <tr><td class=footer>{READER_COMMENT}</table>""",
    "in a form": f"""<form id="page"><nav>{LINKS}</nav><div id="content"><h1>{TITLE}</h1>{BODY}
        </div><div class="newsletter"><p>{READER_COMMENT}</p></div></form>""",
    "line breaks": f"""<article><h1>{TITLE}</h1><p>{ARTICLE_PARAGRAPHS[0]}<br>{ARTICLE_PARAGRAPHS[1]}</p>
        <p>{ARTICLE_PARAGRAPHS[2]}<br>{ARTICLE_PARAGRAPHS[3]}</p></article>""",
    "sections": f"""<nav>{LINKS}</nav><article><h1>{TITLE}</h1><p>{ARTICLE_PARAGRAPHS[0]}</p>
        <section id="side-effects"><p>{ARTICLE_PARAGRAPHS[1]}</p></section>
        <section id="discussion"><h2>{ARTICLE_PARAGRAPHS[2]}</h2><p>{ARTICLE_PARAGRAPHS[3]}</p></section></article>""",
    "custom elements": f"""<app-shell><top-nav>{LINKS}</top-nav><article><h1>{TITLE}</h1>
        <rich-copy>{BODY}</rich-copy><x-thread class="comments"><p>{READER_COMMENT}</p></x-thread></article>
        <cookie-bar>{READER_COMMENT}</cookie-bar></app-shell>""",
    # The class names and IDs in the next three layouts do not appear in the training pages.
    "german names": f"""<div class="kopfzeile">{LINKS}</div><div id="seite"><div class="beitrag">
        <h1 class="titel">{TITLE}</h1><div class="fliesstext">{BODY}</div></div>
        <div class="spalte"><h3>Mehr</h3>{LINKS}</div></div><div class="fuss">{READER_COMMENT}</div>""",
    "utility classes": f"""<div class="flex gap-2">{LINKS}</div><div class="mx-auto max-w-xl">
        <h1 class="font-bold">{TITLE}</h1>{BODY.replace("<p>", '<p class="mt-4">')}</div>
        <div class="mt-8 border-t"><div class="p-2"><div><a href="/u">Sam</a></div><p>{READER_COMMENT}</p>
        </div><div class="p-2"><div><a href="/u">Kim</a></div><p>{READER_COMMENT}</p></div></div>""",
    "marked-up words": f"""<nav>{LINKS}</nav><article><h1><span class="ttl">{TITLE}</span></h1>
        {BODY.replace("T", '<span class="initial">T</span>').replace("weir", '<i id="g">weir</i>')}
        </article><footer>{READER_COMMENT}</footer>""",
}


def wrap_article_body(class_name: str) -> list[tuple[str, str]]:
    return [
        ("</h1>", f'</h1><div class="{class_name}">'),
        ("</article>", "</div></article>"),
    ]


def append_to_article(element: str) -> list[tuple[str, str]]:
    return [("</article>", f"{element}</article>")]


# HTML replacements that should not change a page's main text.
VARIANTS = {
    **{
        name: wrap_article_body(name)
        for name in ("article-body", "article-body paywall", "commentary")
    },
    "share buttons": wrap_article_body("entry-content has-share-buttons"),
    "advert slot": append_to_article('<ins class="ad">Buy now and save.</ins>'),
    "advert in a line": [
        ("<p>", '<p><span class="advert">Buy now, while stocks last.</span>')
    ],
    "notice": append_to_article(
        '<cookie-bar class="cookie-notice">We use cookies.</cookie-bar>'
    ),
    "thread": append_to_article(
        f'<x-thread class="comments"><p>{READER_COMMENT}</p><p>I disagree.</p></x-thread>'
    ),
    "one remark": append_to_article(
        '<x-thread class="comments"><p>Nice post!</p></x-thread>'
    ),
    "bare remark": append_to_article(
        '<x-thread class="comments">Nice post!</x-thread>'
    ),
    "sidebar by role": append_to_article(
        f'<div role="complementary"><p>{READER_COMMENT}</p></div>'
    ),
    "notice by role": append_to_article(
        '<div role="dialog">We value your privacy. Accept all?</div>'
    ),
}


def article(page: str) -> str:
    blocks = re.split(
        "</?p>|<br>|</h1>", re.search("(?s)<article>(.*)</article>", page)[1]
    )
    texts = (
        " ".join(html.unescape(re.sub("<[^>]*>", "", block)).split())
        for block in blocks
    )
    return "\n".join(filter(None, texts))


@pytest.fixture(scope="module")
def model():
    return html_extraction.default_model()


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_handwritten_layouts(model, layout):
    page = f"<html><head><title>{TITLE}</title></head><body>{LAYOUTS[layout]}</body></html>"
    assert html_extraction.main_texts([page], model) == [
        "\n".join([TITLE, *ARTICLE_PARAGRAPHS])
    ]


def test_keeps_paragraph_following_paragraph_with_line_break(model):
    first, second, _, last = ARTICLE_PARAGRAPHS
    page = f"<article><h1>{TITLE}</h1><p>{first}<br>{second}</p><p>{last}</p></article>"
    assert html_extraction.main_texts([page], model) == [
        "\n".join([TITLE, first, second, last])
    ]


@pytest.mark.parametrize("variant", VARIANTS)
def test_ignores_misleading_class_names_and_inline_boilerplate(
    model, sample_dir, variant
):
    pages = pq.read_table(folder.path(sample_dir, "pages"))["html"].to_pylist()
    expected = list(map(article, pages))
    for old, new in VARIANTS[variant]:
        pages = [page.replace(old, new, 1) for page in pages]
    actual = html_extraction.main_texts(pages, model)
    assert np.mean([a == b for a, b in zip(actual, expected)]) >= 0.99


def shape(page: str) -> list[list]:
    nodes = parse_pages([page])
    return [
        list(values)
        for values in (nodes.parent, nodes.end, nodes.depth, nodes.marks, nodes.text)
    ]


def test_aria_role_is_parsed_as_equivalent_tag():
    page_with_roles = '<div role="x Navigation">a</div><span role="dialog">b</span><div role="note">c</div>'
    assert shape(page_with_roles) == shape("<nav>a</nav><dialog>b</dialog><div>c</div>")


def test_custom_element_with_block_children_closes_open_paragraph():
    suffix = "<x-box>c<p>d</p></x-box>e</div>"
    assert shape(f'<div><p>a<i id="n">b{suffix}') == shape(
        f'<div><p>a<i id="n">b</i></p>{suffix}'
    )
    assert parse_pages(["<p>a<x-term>b</x-term>c"]).depth.tolist() == [0, 1, 2, 2, 3, 2]


def test_save_and_load_preserves_predictions(spark, model, tmp_path):
    html_extraction.save(spark, model, str(tmp_path / "extractor.json"))
    loaded_model = html_extraction.load(spark, str(tmp_path / "extractor.json"))
    pages = [page for page, _ in generate_synthetic_pages(30, first_seed=100_000)]
    assert html_extraction.main_texts(
        pages, loaded_model
    ) == html_extraction.main_texts(pages, model)


def test_extraction_runs_without_package_installed(model):
    pickled_task = cloudpickle.dumps(partial(html_extraction.main_texts, [BODY], model))
    script = "import pickle, sys; sys.modules['caseload'] = None; pickle.load(sys.stdin.buffer)()"
    subprocess.run([sys.executable, "-c", script], input=pickled_task, check=True)


def test_exact_match_rate_on_held_out_layouts(model):
    pages, expected = zip(*generate_synthetic_pages(200, first_seed=100_000))
    actual = html_extraction.main_texts(list(pages), model)
    assert sum(a == b for a, b in zip(actual, expected)) >= 185


def test_strips_markup_and_decodes_html_entities(model):
    page = (
        "<article><h1> A &amp;amp; B\n</h1><script>x = '</p>no'</script><style>p{}</style>"
        "<p>One <b>wo</b>rd&nbsp;&#233;<!-- no --><span hidden><span>no</span>no</span> end."
        "<br>Next &lt;line&gt;.<p style='display: none'>no<p><![if x]>Cut off, and still te"
    )
    expected = "A &amp; B\nOne word é end.\nNext <line>.\nCut off, and still te"
    assert html_extraction.main_texts([page], model) == [expected]


def test_handles_edge_case_pages(spark, model):
    paragraphs = [f"Paragraph {n}, which goes on for a while." for n in range(25_000)]
    pages = {
        1: (None, ""),
        2: ("", ""),
        3: (f"<nav>{LINKS}</nav>", ""),
        4: (
            f"<article>{''.join(f'<p>{p}' for p in paragraphs)}",
            "\n".join(paragraphs),
        ),
        5: (f"<article>{'<div>' * 5000}{BODY}", "\n".join(ARTICLE_PARAGRAPHS)),
        None: (
            f"</div></p><article>{BODY}</article></article><",
            "\n".join(ARTICLE_PARAGRAPHS),
        ),
    }
    rows = [(page_id, None, page) for page_id, (page, _) in pages.items()] * 2
    pages_df = table(spark, "page_id long, url string, html string", rows)
    pages_df = pages_df.withColumns({"text": F.lit(1), "n_chars": F.lit(1)})
    expected = [
        (page_id, None, text, len(text)) for page_id, (_, text) in pages.items()
    ] * 2
    assert_rows_equal(html_extraction.extract(pages_df, model), expected)
    assert html_extraction.extract(pages_df.limit(0), model).collect() == []


def test_decode_finds_highest_scoring_consistent_mask():
    nodes = parse_pages(["<div>a<p>b</p><div><p>c</p>d</div></div><div></div>"])
    num_nodes = len(nodes.text)

    def is_consistent(mask: np.ndarray) -> bool:
        has_text = nodes.subtree_sums(mask & (np.array(nodes.text) != "")) > 0
        return bool((mask == has_text).all())

    valid_masks = [
        m
        for m in map(np.array, product([False, True], repeat=num_nodes))
        if is_consistent(m)
    ]
    for logits in np.random.default_rng(0).normal(size=(50, num_nodes)):
        best_mask = max(valid_masks, key=lambda mask: logits[mask].sum())
        assert (html_extraction.decode(nodes, logits) == best_mask).all()


def test_boosting_learns_feature_interaction():
    features = np.random.default_rng(0).integers(0, 10, (4000, 4)).astype(np.float32)
    labels = (features[:, 0] > 3) ^ (features[:, 2] > 6)
    ensemble = boosting.fit(features[:3000], labels[:3000], trees=30)
    assert ((ensemble.logits(features[3000:]) > 0) == labels[3000:]).all()


def test_trains_extractor_on_labelled_pages(spark):
    rows = [
        (f"<nav>Keep {n}</nav><article>{BODY}</article>", f"Keep {n}")
        for n in range(60)
    ]
    custom_model = html_extraction.train(
        table(spark, "html string, text string", rows), most_pages=50
    )
    assert html_extraction.main_texts(
        [f"<nav>Keep me</nav><article>{BODY}"], custom_model
    ) == ["Keep me"]


def test_query_extracts_article_from_every_page(spark, sample_dir):
    pages = folder.read_raw_table(spark, sample_dir, "pages").collect()
    actual_df = queries.page_texts(spark, sample_dir).select("page_id", "text")
    assert_rows_equal(actual_df, [(row.page_id, article(row.html)) for row in pages])
