"""Small corpora for the text operator tests. All texts are synthetic."""

from __future__ import annotations

import hashlib
import random
import re
from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession

from tests.building import table

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
# Names that operators use for output or intermediate columns.
CLASHING_NAMES = (
    "text_hash decision_0 Redacted_0 spans size key count component fingerprint votes ids score "
    "quota_0 quality"
).split()

_SYLLABLES = "ka lo mi ren tu sha ver din ol pe".split()
_FUNCTION_WORDS = "the of and to a in is that it was".split()


def prose(seed: int, n_words: int = 120) -> str:
    """Generate sentences that mix synthetic content words with English function words."""
    rng = random.Random(seed)

    def sample_word() -> str:
        content_word = "".join(rng.choices(_SYLLABLES, k=3))
        return rng.choice(_FUNCTION_WORDS) if rng.random() < 0.35 else content_word

    sentences = [
        " ".join(sample_word() for _ in range(10)).capitalize()
        for _ in range(n_words // 10)
    ]
    return "".join(f"{s}.{rng.choice('  \n')}" for s in sentences).strip()


def junk(seed: int) -> str:
    """Generate low-quality text with excess symbols, pipe delimiters or all caps."""
    tokens = prose(seed).split()
    content_words = [token for token in tokens if token not in _FUNCTION_WORDS]
    return ["### ".join(tokens), " | ".join(content_words), "!! ".join(tokens).upper()][
        seed % 3
    ]


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "Two Words",
    "ÄÖ 😀 漢字\u00a0x\u2028y \x00 İ",
    "again " * 3000,
    "x" * 50_000,
    "7" * 50_000,
    prose(-1, 20_000),
]


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame from the texts, with sequential IDs starting at 0."""
    rows = [(i, text, "en", "web", len(text or "")) for i, text in enumerate(texts)]
    return table(spark, rows, DOCUMENTS_SCHEMA)


def make_edge_case_rows() -> list[tuple]:
    """Build rows covering nulls in every column, edge-case texts, duplicate rows and duplicate IDs."""
    rows = [
        (i, text, "en", "web", len(text or ""))
        for i, text in enumerate(EDGE_CASE_TEXTS)
    ]
    rows += [(100, prose(100), None, None, None)] * 3 + [(100, prose(101), "de", "", 1)]
    rows += [(None, prose(102), "en", "web", 0), (None,) * 5]
    return [*rows, (-(2**63), prose(103), None, None, None)]


def make_edge_case_documents(spark: SparkSession) -> DataFrame:
    """Create a DataFrame of edge-case rows, with extra columns whose names collide or need quoting."""
    extra_columns = [f"'extra' AS `{name}`" for name in (*CLASHING_NAMES, "with.dot")]
    return table(spark, make_edge_case_rows(), DOCUMENTS_SCHEMA).selectExpr(
        "*", *extra_columns
    )


def reference_words(text: str | None) -> list[str]:
    """Split text into words on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def reference_spans(
    text: str | None, rules: Sequence[tuple[str, str, Callable]]
) -> list[tuple]:
    """Return the spans each (kind, pattern, validator) rule accepts, sorted by start, then rule order."""
    spans = [
        (match.start(), match.end(), kind)
        for kind, pattern, is_valid in rules
        for match in re.finditer(pattern, text or "")
        if is_valid(match)
    ]
    return sorted(spans, key=lambda span: span[0])


def reference_connected_components(items: Sequence, has_edge: Callable) -> list[int]:
    """Label each item with the lowest index in its connected component by comparing all pairs."""
    labels = list(range(len(items)))
    for i, item in enumerate(items):
        neighbor_labels = {labels[j] for j in range(i) if has_edge(items[j], item)}
        labels = [
            (
                min(neighbor_labels)
                if neighbor_labels and n in neighbor_labels | {i}
                else n
            )
            for n in labels
        ]
    return labels


def assert_span_report(
    report: DataFrame, docs: DataFrame, rules: Sequence[tuple]
) -> None:
    """Assert that each document's counts, digest and spans match ``rules``, allowing extra spans."""
    rows_by_id = {row.doc_id: row for row in report.collect()}
    for doc in docs.collect():
        base_spans = [
            f"{kind}:{start}:{end}"
            for start, end, kind in reference_spans(doc.text, rules)
        ]
        counts = [
            sum(span.startswith(f"{kind}:") for span in base_spans)
            for kind, _, _ in rules
        ]
        *actual, spans = rows_by_id.pop(doc.doc_id)
        assert actual == [
            doc.doc_id,
            *counts,
            hashlib.sha256(",".join(base_spans).encode()).hexdigest(),
        ]
        assert [span for span in spans.split(",") if span in base_spans] == base_spans
    assert not rows_by_id
