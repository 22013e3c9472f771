"""Main text extraction from web pages using a graphical model over the DOM tree.

Each node has one of three states: frame (a wrapper around the article), content, or clutter
(boilerplate). Its markup, text and position provide the features, and pairwise potentials link its
state to its parent's. Text blocks are kept if their marginal probability of content exceeds 0.5.

The model is trained on pages labelled with ground-truth main text, falling back to pages with
explicit article markup. Each page is also included with its markup cues masked, so that the model
generalizes to pages without semantic markup.
"""

from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.frames import Transform, scratch_tables
from tallyhouse.llm.dom import ARTICLE_MARKUP_PATTERN, Cue, parse_page
from tallyhouse.llm.ragged import lengths_to_offsets
from tallyhouse.llm.sampling import sample_texts
from tallyhouse.llm.tasks import Columns, sanitize_text, with_computed_columns
from tallyhouse.llm.tree_model import Forest, TreeModel

FRAME, CONTENT, CLUTTER = range(3)

_BLOCK_SEPARATOR = "\n\n"
# Each feature's weights for the (frame, content, clutter) states before training.
_PRIOR_WEIGHTS = {
    "element": (0, 0, 0),
    "text": (-9, 0, 0.5),
    "in_clutter": (0, -6, 6),
    "in_article": (0, 6, -6),
    "beside_article": (0, -5, 5),
    "around_core": (3, 0, 0),
    "in_densest": (0, 1, 0),
    "beside_densest": (0, 0, 1),
    "in_bulk": (0, 1, 0),
    "beside_bulk": (0, 0, 1),
    "in_title": (0, 4, 0),
    "in_paragraph": (0, 0.5, 0),
    "link_share": (0, -2, 2),
    "length": (0, 1, 0),
}
# Rows are indexed by parent state and columns by child state.
_PRIOR_PAIRS = [(0, -2, 0), (-9, 0, -2), (-9, -9, 0)]
UNTRAINED_MODEL = TreeModel(
    np.array(list(_PRIOR_WEIGHTS.values())), np.array(_PRIOR_PAIRS, float)
)


class _PageBatch:
    """DOM trees for a batch of pages, with per-node annotations derived from markup cues."""

    def __init__(self, trees: list[list], with_cues: np.ndarray | bool = True):
        sizes = np.array([len(tree) for tree in trees])
        nodes = (node for tree in trees for node in tree)
        parents, depths, cues, is_paragraph, self.texts, n_link_chars = zip(*nodes)
        self.offsets = lengths_to_offsets(sizes)
        forest = Forest(np.repeat(self.offsets[:-1], sizes) + parents, np.array(depths))
        self.forest = forest
        self._is_paragraph = np.array(is_paragraph)
        self._cues = (
            np.array(cues) * np.broadcast_to(with_cues, len(trees))[forest.trees]
        )
        n_chars = np.fromiter(map(len, self.texts), int)
        self.is_text = n_chars > 0
        self._n_chars = forest.sum_below(n_chars)
        self._n_prose_chars = forest.sum_below(n_chars - n_link_chars)
        self._in_clutter = forest.inside(self._find_clutter())
        self._own_prose = self._n_prose_chars * (self.is_text & ~self._in_clutter)
        self._prose = forest.sum_below(self._own_prose)
        self._is_article = self._find_articles()
        self.in_article = forest.inside(self._is_article) & ~self._in_clutter

    def _find_clutter(self) -> np.ndarray:
        """Flag boilerplate from markup cues, excluding an article's wrappers and its own heading."""
        forest, cues = self.forest, self._cues
        has_content_cue = (cues == Cue.ARTICLE) | (cues == Cue.MAIN)
        n_content_cues = forest.sum_below(has_content_cue)
        n_titles = forest.sum_below(cues == Cue.TITLE)
        n_markers = np.where(
            forest.greatest(n_content_cues) > 0, n_content_cues, n_titles
        )
        has_all_markers = (n_markers > 0) & (n_markers == forest.greatest(n_markers))
        has_most_prose = 2 * self._n_prose_chars > forest.greatest(self._n_prose_chars)
        can_wrap = (cues == Cue.CLUTTER) | (cues == Cue.HEADER) & (n_content_cues > 0)
        is_heading = (
            (cues == Cue.HEADER) & (n_titles > 0) & forest.inside(has_content_cue)
        )
        # By HTML convention, user comments are marked up as nested articles.
        is_nested = (cues == Cue.ARTICLE) & forest.inside(cues == Cue.ARTICLE)[
            forest.parents
        ]
        has_clutter_cue = (
            (cues >= Cue.HEADER)
            & ~(can_wrap & has_all_markers & has_most_prose)
            & ~is_heading
        )
        return has_clutter_cue | is_nested & (n_titles == 0) & ~has_most_prose

    def _find_articles(self) -> np.ndarray:
        """Flag each page's articles, excluding teasers, or fall back to its main element."""
        is_article = (self._cues == Cue.ARTICLE) & ~self._in_clutter
        is_main = (self._cues == Cue.MAIN) & ~self._in_clutter
        is_article &= 3 * self._prose >= self.forest.greatest(self._prose * is_article)
        return np.where(self.forest.greatest(is_article), is_article, is_main)

    def _find_densest(self) -> np.ndarray:
        """Flag the element with the most prose in its paragraphs, weighting its children's by 0.5."""
        parents = self.forest.parents
        n_nodes = len(self.texts)
        direct_prose = np.bincount(parents[parents], self._own_prose, n_nodes)
        scores = (
            direct_prose
            + np.bincount(parents, direct_prose * (self.forest.depths > 0), n_nodes) / 2
        )
        return (scores > 0) & (scores == self.forest.greatest(scores))

    def _find_bulk(self) -> np.ndarray:
        """Flag the deepest multi-block element containing at least 80% of the page's prose."""
        forest = self.forest
        is_candidate = self._prose >= 0.8 * forest.greatest(self._prose)
        is_candidate &= (forest.sum_below(self._own_prose > 0) > 1) | (
            forest.depths == 0
        )
        return is_candidate & (
            forest.depths == forest.greatest(forest.depths * is_candidate)
        )

    def features(self) -> np.ndarray:
        forest = self.forest
        page_has_article = forest.greatest(self._is_article)
        use_heuristics = ~page_has_article & ~self._in_clutter
        columns = {
            "element": ~self.is_text,
            "text": self.is_text,
            "in_clutter": self._in_clutter,
            "around_core": False,
            "in_title": forest.inside(self._cues == Cue.TITLE) & use_heuristics,
            "in_paragraph": self._is_paragraph[forest.parents] & use_heuristics,
            "link_share": 1 - self._n_prose_chars / np.maximum(self._n_chars, 1),
            "length": np.log1p(np.minimum(self._own_prose, 1000) / 50) * use_heuristics,
        }
        for name, is_core, is_eligible in (
            ("article", self._is_article, page_has_article & ~self._in_clutter),
            ("densest", self._find_densest(), use_heuristics),
            ("bulk", self._find_bulk(), use_heuristics),
        ):
            is_inside = forest.inside(is_core)
            contains_core = forest.sum_below(is_core) > 0
            columns[f"in_{name}"] = is_eligible & is_inside
            columns[f"beside_{name}"] = is_eligible & ~is_inside & ~contains_core
            columns["around_core"] |= is_eligible & ~is_inside & contains_core
        has_text = self._n_chars > 0
        return np.column_stack([columns[name] * has_text for name in _PRIOR_WEIGHTS])

    def states(self, is_content: np.ndarray) -> np.ndarray:
        """Propagate text block labels to all nodes.

        Nodes above the content blocks' lowest common ancestor are labelled `FRAME`.
        """
        forest = self.forest
        n_content = forest.sum_below(is_content & self.is_text)
        has_all_content = (
            (n_content > 0) & (n_content == forest.greatest(n_content)) & ~self.is_text
        )
        states = np.where(n_content > 0, CONTENT, CLUTTER)
        states[forest.parents[has_all_content & (forest.depths > 0)]] = FRAME
        return states


def fit_extractor(
    htmls: list[str],
    main_texts: list[str | None],
    n_steps: int = 60,
    regularization: float = 0.03,
) -> TreeModel:
    """Fit on pages and their main texts, skipping unlabelled pages that have no article markup."""
    trees, labels = [], []
    for html, main_text in zip(htmls, main_texts):
        tree = parse_page(html)
        if main_text is None:
            is_content = _PageBatch([tree]).in_article
        else:
            blocks = set(main_text.split(_BLOCK_SEPARATOR))
            is_content = np.array([node.text in blocks for node in tree])
        if main_text is not None or is_content.any():
            trees.append(tree)
            labels.append(is_content)
    if not trees:
        return UNTRAINED_MODEL
    pages = _PageBatch(trees * 2, with_cues=np.repeat([True, False], len(trees)))
    states = pages.states(np.concatenate(labels * 2))
    return UNTRAINED_MODEL.fitted(
        pages.forest, pages.features(), states, n_steps, regularization
    )


def _sample_article_pages(
    pages: DataFrame, min_pages: int, checkpoint: Transform
) -> DataFrame:
    """Return at least `min_pages` distinct pages with article markup, or all if there are fewer.

    Parsing is expensive, so start with a hash-based sample and grow it until it has enough pages.
    """

    def has_article_markup(htmls: pa.Array) -> Columns:
        return [
            [
                bool(_PageBatch([parse_page(html)]).in_article.any())
                for html in htmls.to_pylist()
            ]
        ]

    stride = max(pages.count() // (2 * min_pages), 1)
    while True:
        is_sampled = F.pmod(F.xxhash64("text"), F.lit(stride)) == 0
        candidates = pages.filter(
            is_sampled & F.col("text").rlike(ARTICLE_MARKUP_PATTERN)
        )
        flagged_df = with_computed_columns(
            candidates, "declares boolean", has_article_markup, "text"
        )
        article_pages = checkpoint(
            flagged_df.filter("declares").drop("declares").distinct()
        )
        if stride == 1 or article_pages.count() >= min_pages:
            return article_pages
        stride = max(stride // 8, 1)


def train_extractor(
    pages: DataFrame,
    html_col: str = "html",
    main_text: str | None = None,
    max_pages: int = 500,
    max_bytes: int = 8 * 2**20,
) -> TreeModel:
    """Train on a hash-based sample of whole labelled pages, up to `max_pages` and `max_bytes` total.

    The `main_text` column holds the ground truth where available, and those pages take priority.
    Pages with article markup fill the remaining budget. If there are no labelled pages, return
    `UNTRAINED_MODEL`, which relies on markup cues.
    """
    ground_truth = F.col(main_text) if main_text else F.lit(None).cast("string")
    df = pages.select(
        sanitize_text(html_col).alias("text"), ground_truth.alias("truth")
    )
    sample = sample_texts(
        df.filter(F.isnotnull("truth")), max_pages, max_bytes
    ).collect()
    remaining_pages = max_pages - len(sample)
    remaining_bytes = max_bytes - sum(len(row.text.encode()) for row in sample)
    if remaining_pages and remaining_bytes:
        unlabelled_pages = df.filter(
            F.isnull("truth") & (F.octet_length("text") <= remaining_bytes)
        )
        with scratch_tables(pages.sparkSession) as checkpoint:
            article_pages = _sample_article_pages(
                unlabelled_pages, remaining_pages, checkpoint
            )
            sample += sample_texts(
                article_pages, remaining_pages, remaining_bytes
            ).collect()
    return fit_extractor([row.text for row in sample], [row.truth for row in sample])


def predict_main_texts(htmls: list[str], model: TreeModel) -> list[str]:
    pages = _PageBatch([parse_page(html) for html in htmls])
    marginals, _ = model.marginals(pages.forest, pages.features())
    is_content = pages.is_text & (marginals[:, CONTENT] > 0.5)
    return [
        _BLOCK_SEPARATOR.join(compress(pages.texts[start:stop], is_content[start:stop]))
        for start, stop in zip(pages.offsets, pages.offsets[1:])
    ]


def extract_main_text(
    pages: DataFrame, model: TreeModel, html_col: str = "html"
) -> DataFrame:
    """Add a ``text`` column with the article's blocks in document order, separated by blank lines.

    The text is empty if the page is null or has no content. Malformed HTML is parsed on a
    best-effort basis.
    """

    def extract_batch(htmls: pa.Array) -> Columns:
        return [predict_main_texts(htmls.to_pylist(), model)]

    return with_computed_columns(pages, "text string", extract_batch, html_col)
