"""Extract the main text of web pages with a CRF over each page's DOM tree.

Every block is labelled content or boilerplate, and a pairwise potential links it to its parent.
Belief propagation gives each block's probability of being content. As a result, a two-word
paragraph inside an article is kept, while a long paragraph in a comment section is dropped.
"""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import make_valid_utf8, octet_length, xxhash64

from millrace.functions.columns import col
from millrace.llm.arrays import map_texts
from millrace.llm.crf import UNKNOWN, TreeCRF, fit_crf
from millrace.llm.dom import Page
from millrace.llm.page_features import PageTrees
from millrace.llm.rows import collect_training_sample


def fit_page_model(
    *dfs: DataFrame,
    max_pages: int = 600,
    max_page_bytes: int = 100_000,
    html: str = "html",
) -> TreeCRF:
    """Train on up to ``max_pages`` pages per DataFrame, skipping pages over ``max_page_bytes``.

    Labels come from ``data-main-text="yes"`` or ``"no"`` attributes, as in the output of
    :func:`generate_labelled_pages`. Other pages contribute only the labels implied by their markup;
    see :meth:`PageTrees.labels`. Raises ``ValueError`` if no DataFrame yields any label.
    """
    pages = [Page("")]
    for df in dfs:
        eligible_pages = df.filter(octet_length(col(html)) <= max_page_bytes)
        markup = make_valid_utf8(col(html))
        sample = collect_training_sample(
            eligible_pages, xxhash64(col(html)), max_pages, html=markup
        )
        pages += map(Page, sample["html"].to_pylist())
    trees = PageTrees(pages)
    labels = trees.labels()
    if (labels == UNKNOWN).all():
        raise ValueError("none of the pages is labelled")
    return fit_crf(trees.forest(), labels, steps=120)


def extract_main_text(
    pages: DataFrame, model: TreeCRF, *, threshold: float = 0.5, html: str = "html"
) -> DataFrame:
    """Add or replace ``text`` with the blocks whose content probability is at least ``threshold``.

    Blocks are joined with a space in document order, with character references decoded and
    whitespace collapsed. The article's title counts as content. A page that is null, empty or has
    no content yields an empty string; unclosed and unmatched tags are tolerated. Each page is
    processed independently, without a shuffle or truncation, so duplicate rows get the same result
    and empty input yields no rows. Other columns pass through unchanged, including nulls.
    """

    def extract(markups: pa.Array) -> pa.Array:
        parsed_pages = [Page(markup) for markup in markups.to_pylist()]
        trees = PageTrees(parsed_pages)
        is_content = (model.marginals(trees.forest()) >= threshold).tolist()
        main_texts = (
            "".join(
                segment.value if is_content[root + segment.node] else " "
                for segment in page.texts
            )
            for page, root in zip(parsed_pages, trees.roots.tolist())
        )
        return pa.array([" ".join(text.split()) for text in main_texts], pa.string())

    return pages.withColumn(
        "text", map_texts(extract, "string", make_valid_utf8(col(html)))
    )
