from itertools import product
from random import Random

import numpy as np
import pytest

from fieldledger.llm import extraction
from fieldledger.llm.chain_crf import ChainCRF, SequenceBatch
from fieldledger.llm.html_blocks import TextBlock, extract_leaf_blocks
from tests.llm.corpora import generate_words

PAGES_SCHEMA = "page_id long, html string, text string"


def made_up_page(seed: int) -> tuple[str, str]:
    """Generate a labelled HTML page and its expected main text."""
    rng = Random(seed)
    heading, *texts = (
        " ".join(generate_words(rng, rng.randint(2, 60))) + "."
        for _ in range(rng.randint(6, 12))
    )
    first_paragraph, *paragraphs = (f"<p>{text}" for text in texts[4:])
    advert = f'<div class="ad" data-main="0">{texts[0]}</div>' * rng.randint(0, 1)
    tag = rng.choice(["article", "main", 'div class="post"'])
    article = f"<{tag} data-main><h1>{heading}</h1>{first_paragraph}{advert}{''.join(paragraphs)}</{tag.split()[0]}>"
    boilerplate = [
        '<nav><a href="/">Home</a></nav>',
        f"<aside><p>{texts[1]}</aside>",
        f'<div id="comments"><p>{texts[2]}</div>',
    ]
    return "".join(
        rng.sample([article, *boilerplate], 4)
    ) + f"<footer>{texts[3]}", " ".join([heading, *texts[4:]])


@pytest.fixture(scope="module")
def model(spark):
    pages = [(seed, made_up_page(seed)[0], None) for seed in range(50)] + [
        (None, None, None),
        (1, "<p>", None),
    ]
    return extraction.train(spark.createDataFrame(pages, PAGES_SCHEMA), max_pages=45)


def test_extracts_main_text_from_unseen_and_edge_case_pages(spark, model):
    pages = [
        (html.replace("data-main", "data-other"), text)
        for html, text in map(made_up_page, range(100, 140))
    ]
    long_text = "Long words go on. " * 4
    pages += [pages[0], (None, ""), ("", ""), ("<nav><a href='/'>Home</a></nav>", "")]
    pages += [
        (
            "<article>" + "<div>" * 3_000 + f"<p>{long_text}" * 5_000,
            (long_text * 5_000).strip(),
        )
    ]
    df = spark.createDataFrame(
        [(None, html, "mine") for html, _ in pages], PAGES_SCHEMA
    )
    actual = [
        (row.html, row.text)
        for row in extraction.extract_main_text(df, model).collect()
    ]
    assert sorted(actual, key=str) == sorted(pages, key=str)


def test_empty_tables(spark, model):
    assert (
        extraction.extract_main_text(
            spark.createDataFrame([], PAGES_SCHEMA), model
        ).collect()
        == []
    )
    with pytest.raises(ValueError):
        extraction.train(spark.createDataFrame([], PAGES_SCHEMA))


@pytest.mark.parametrize(
    ("html", "texts"),
    [
        (
            "<p>un<b>bro</b>ken &amp;amp; &#233;&lt;i&gt;\n\t x<br>y<p><b>two<p>three",
            ["unbroken &amp; é<i> x y", "two", "three"],
        ),
        (
            '<head><title>t</title><script>"</p>"</script><style>p{}</style><body>a<!-- b -->c',
            ["ac"],
        ),
        (
            "<div>a<div>b</div>c</div></span><ul><li>d<li>e</ul>",
            ["a", "b", "c", "d", "e"],
        ),
        (
            '<p>a<script>x</script>b<span hidden>c</span><div style="display: none">d</div>',
            ["ab"],
        ),
        ("<![if x]>a<![ b>&#" + "9" * 5_000 + "; 1 < 2 <a href='cut", ["a� 1 < 2"]),
    ],
)
def test_leaf_blocks_contain_visible_text(html, texts):
    assert [block.text for block in extract_leaf_blocks(html)] == texts


def score_label_sequence(
    crf: ChainCRF, blocks: list[TextBlock], labels: tuple
) -> float:
    transition_scores = (
        crf.transitions[block.follows_sibling][a][b]
        for block, a, b in zip(blocks[1:], labels, labels[1:])
    )
    return sum(transition_scores) + sum(
        crf.evidence(block) for block, label in zip(blocks, labels) if label
    )


@pytest.mark.parametrize("seed", range(5))
def test_crf_decoding_and_gradient_match_brute_force(seed):
    rng = np.random.default_rng(seed)
    blocks = [
        TextBlock("", [name], *(rng.random(2) < 0.5).tolist()) for name in "abcabc"
    ]
    label_sequences = list(product([False, True], repeat=6))
    parameters = rng.normal(size=11)

    def build_crf(weights: np.ndarray) -> ChainCRF:
        return ChainCRF(
            dict(zip("abc", weights.tolist())), weights[3:].reshape(2, 2, 2).tolist()
        )

    def log_likelihood(weights: np.ndarray) -> float:
        scores = [
            score_label_sequence(build_crf(weights), blocks, labels)
            for labels in label_sequences
        ]
        return scores[
            label_sequences.index(tuple(block.is_main for block in blocks))
        ] - np.logaddexp.reduce(scores)

    best_labels = max(
        label_sequences,
        key=lambda labels: score_label_sequence(build_crf(parameters), blocks, labels),
    )
    assert build_crf(parameters).decode(blocks) == list(best_labels)
    numerical_gradient = [
        (log_likelihood(parameters + 1e-6 * axis) - log_likelihood(parameters)) / 1e-6
        for axis in np.eye(11)
    ]
    gradient = SequenceBatch([blocks, []]).gradient(
        parameters[:3], parameters[3:].reshape(2, 2, 2)
    )
    assert np.concatenate(gradient, axis=None) == pytest.approx(
        numerical_gradient, abs=1e-4
    )
