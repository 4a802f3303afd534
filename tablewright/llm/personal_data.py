"""Finding and masking personal data, by format and by the contexts that the corpus itself teaches.

Values of a well-known format are the seeds. The words around them become patterns, such as
``call me on <number>``. Patterns and the distinct values they surround form a graph, which is scored in
rounds: a pattern is trusted when most of its values are known to be of one kind, and a trusted pattern
passes that kind on to its other values, which then vouch for further patterns. The texts are searched once;
the rounds run on the graph, which holds hashes of the values and not the values themselves.
"""

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.functions.columns import named, unique_column_name
from tablewright.llm.texts import (
    chunks,
    text_digest,
    map_texts,
    sanitize_text,
    with_findings,
)
from tablewright.plans.joins import lookup_join
from tablewright.plans.tasks import Columns, map_batches
from tablewright.plans.workspace import checkpoint, stored

SPANS_SCHEMA = "array<struct<start: int, end: int, kind: string, origin: string>>"
CONTEXT_CHARS = 48
# An unlabelled value lowers a pattern's confidence, but less than a value labelled with a different kind.
UNKNOWN_WEIGHT = 0.25


def _extract_digits(value: str) -> list[int]:
    return [int(character) for character in value if "0" <= character <= "9"]


def _is_valid_ipv4(value: str) -> bool:
    return all(
        len(digits := octet.lstrip("0")) <= 3 and int(digits or 0) <= 255
        for octet in value.split(".")
    )


def _passes_luhn(value: str) -> bool:
    digits = _extract_digits(value)[::-1]
    return (
        sum(digits[::2]) + sum(sum(divmod(2 * digit, 10)) for digit in digits[1::2])
    ) % 10 == 0


def _is_valid_card_number(value: str) -> bool:
    return 16 <= len(_extract_digits(value)) <= 19 and _passes_luhn(value)


# Regex and validator for each kind. (*SKIP) prevents rescanning a failed run, which keeps the search linear.
PII_FORMATS = {
    "email": (
        regex.compile(r"[A-Za-z0-9._%+-]+(*SKIP)@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+"),
        bool,
    ),
    "ip": (regex.compile(r"[0-9]+(*SKIP)(?:\.[0-9]+){3}"), _is_valid_ipv4),
    "card": (regex.compile(r"[0-9]++(?:[ -][0-9]++)*+"), _is_valid_card_number),
    "phone": (
        regex.compile(r"\+[0-9][ ().0-9-]+[0-9]"),
        lambda value: 8 <= len(_extract_digits(value)) <= 15,
    ),
}

# Candidate identifiers: a possibly obfuscated email address, seven or more digits, or a code containing a digit.
_CANDIDATE_PATTERN = regex.compile(
    r"""(?<![\w.%+-]) [\w.%+-]++ (?:@|\ ?[\[(]at[\])]\ ?) [\w-]++ (?:(?:\.|\ ?[\[(]dot[\])]\ ?) [\w-]++)*+
      | (?<![\w+]) [+(]? [0-9] (?:[\ ()./-]{0,2}+ [0-9]){6,}+ (*SKIP) (?!\w)
      | (?<![\w-]) (?=[A-Za-z-]*+[0-9]) [A-Za-z0-9] (?:-?+[A-Za-z0-9]){5,}+ (?!\w)""",
    regex.VERBOSE,
)
_IDENTIFIER_PREFILTER_PATTERN = r"[0-9@]|[\[(]at[\])]"
_CONTEXT_WORD_PATTERN = regex.compile(r"\p{L}+")
_MASK_CHAR = "\0"
_MENTION_SCHEMA = """start int, end int, kind string, origin string, value string,
    ruled_out array<string>, patterns array<string>"""


def _find_format_matches(text: str) -> list[tuple[int, int, str]]:
    matches = (
        (kind, match)
        for kind, (pattern, _) in PII_FORMATS.items()
        for match in pattern.finditer(text)
    )
    return [
        (*match.span(), kind)
        for kind, match in matches
        if PII_FORMATS[kind][1](match[0])
    ]


def _replace_spans(text: str, spans: list[tuple[int, int, str]], replacement_fn) -> str:
    """Replace each span with ``replacement_fn(kind, length)``, excluding any part that an earlier span covers."""
    parts, offset = [], 0
    for start, end, kind in sorted(
        spans, key=lambda span: (span[0], -span[1], span[2])
    ):
        if end > offset:
            parts += [
                text[offset:start],
                replacement_fn(kind, end - max(start, offset)),
            ]
            offset = end
    return "".join([*parts, text[offset:]])


def _value_shape(value: str) -> str:
    """Return a placeholder for the value's coarse shape. A pattern applies only to the shape it was seen with."""
    if regex.search(r"@|[\[(]at[\])]", value):
        return "<address>"
    return (
        "<code>"
        if _CONTEXT_WORD_PATTERN.search(value)
        else "<number>" if len(_extract_digits(value)) < 14 else "<long number>"
    )


def _excluded_kinds(value: str) -> list[str]:
    """Return the kinds that cannot be inferred from context because the candidate fails their validation."""
    failed_checks = {
        "card": not _passes_luhn(value),
        "ip": PII_FORMATS["ip"][0].match(value),
    }
    return [kind for kind, failed in failed_checks.items() if failed]


def _build_context_patterns(
    context: str, start: int, end: int, placeholder: str
) -> list[str]:
    before = _CONTEXT_WORD_PATTERN.findall(
        context[max(0, start - CONTEXT_CHARS) : start].rpartition("\n")[2].lower()
    )
    after = _CONTEXT_WORD_PATTERN.findall(
        context[end : end + CONTEXT_CHARS].partition("\n")[0].lower()
    )
    return [
        " ".join([*before[len(before) - n_before :], placeholder, *after[:n_after]])
        for n_before, n_after in ((1, 0), (2, 0), (1, 1), (0, 2))
        if n_before <= len(before) and n_after <= len(after)
    ]


def _iter_mentions(text: str) -> Iterator[tuple]:
    """Yield a tuple matching ``_MENTION_SCHEMA`` for each seed and candidate. Candidates have a null kind."""
    mentions, masked_text = [], text
    # Two adjacent values can match as one that fails validation; masking the first exposes the second.
    for origin in ("format", "adjacent"):
        if not (spans := _find_format_matches(masked_text)):
            break
        mentions += [(*span, origin) for span in spans]
        masked_text = _replace_spans(
            masked_text, spans, lambda _, length: _MASK_CHAR * length
        )
    mentions += [
        (*match.span(), None, "context")
        for match in _CANDIDATE_PATTERN.finditer(masked_text)
    ]
    for start, end, kind, origin in mentions:
        value = text[start:end]
        yield start, end, kind, origin, value, _excluded_kinds(
            value
        ), _build_context_patterns(masked_text, start, end, _value_shape(value))


def _instance_hash(value: str) -> Column:
    return F.xxhash64(F.lower(value)).alias("instance")


def _extract_mentions(docs: DataFrame, text: str) -> DataFrame:
    def scan_batch(batch: pa.RecordBatch) -> Columns:
        batch = batch.filter(
            pc.match_substring_regex(batch["text"], _IDENTIFIER_PREFILTER_PATTERN)
        )
        for chunk in chunks(batch["text"]):
            records = [
                (row["digest"], *mention)
                for row in batch[chunk].to_pylist()
                for mention in _iter_mentions(row["text"])
            ]
            if records:
                yield list(zip(*records))

    texts = docs.select(
        text_digest(sanitize_text(text)).alias("digest"),
        sanitize_text(text).alias("text"),
    )
    mentions = map_batches(texts, scan_batch, f"digest binary, {_MENTION_SCHEMA}")
    return mentions.withColumn("instance", _instance_hash("value")).drop("value")


def _select_confident_patterns(
    labelled_edges: DataFrame, confidence: float
) -> DataFrame:
    """Return each confident pattern's best-supported kind. A negative pseudocount of one penalizes rare patterns."""
    weight = F.when(F.col("kind").isNull(), UNKNOWN_WEIGHT).otherwise(1.0)
    kind_stats = labelled_edges.groupBy("pattern", "kind").agg(
        F.sum("belief").alias("support"), F.sum(weight).alias("seen")
    )
    best = F.max(F.struct(F.round("support", 6).alias("support"), "kind"))
    score = F.round(best["support"] / (F.sum("seen") + 1), 6)
    scored = kind_stats.groupBy("pattern").agg(
        best["kind"].alias("kind"), score.alias("belief")
    )
    return scored.filter(F.col("belief") >= confidence)


def bootstrap(
    edges: DataFrame, seeds: DataFrame, rounds: int, confidence: float
) -> DataFrame:
    """Propagate labels and return ``instance``, ``kind`` and ``belief`` for the ``seeds`` and all discovered values.

    ``edges`` has the columns ``pattern``, ``instance`` and ``ruled_out`` (the kinds excluded for that instance).
    """
    edges = stored(edges.distinct(), "pattern-edges")
    labels = checkpoint(
        seeds.groupBy("instance").agg(
            F.max("kind").alias("kind"), F.lit(1.0).alias("belief")
        )
    )
    for _ in range(rounds):
        labelled_edges = lookup_join(edges, labels, ["instance"])
        confident_patterns = checkpoint(
            _select_confident_patterns(labelled_edges, confidence)
        )
        unlabelled_edges = labelled_edges.filter(F.col("kind").isNull()).select(
            edges.columns
        )
        candidates = lookup_join(
            unlabelled_edges, confident_patterns, ["pattern"], "inner"
        ).filter("NOT array_contains(ruled_out, kind)")
        best_labels = candidates.groupBy("instance").agg(
            F.max(F.struct("belief", "kind")).alias("best")
        )
        new_labels = checkpoint(
            best_labels.select("instance", "best.kind", "best.belief")
        )
        if new_labels.isEmpty():
            break
        labels = labels.unionByName(new_labels)
    return labels


def find_personal_data(
    docs: DataFrame,
    seeds: DataFrame | None = None,
    rounds: int = 3,
    confidence: float = 0.7,
    text: str = "text",
    output: str = "spans",
) -> DataFrame:
    """Add the ``spans`` of personal data in each whole text, by start, in code points and with exclusive ends.

    A span's ``origin`` is 'format' for a match of ``FORMATS``, 'adjacent' for one that a neighbouring match
    had obscured, and 'context' for a value that patterns discovered, wherever in the corpus it stands.
    ``seeds`` (kind, value) names further known values, also of new kinds; rows with a null are ignored.
    Spans of different formats may overlap. Between equally supported kinds, the last by name wins.
    A null or empty text has no spans. Copies get equal spans, and give a pattern no further support.
    """
    mentions = stored(_extract_mentions(docs, text), "mentions")
    seed_labels = mentions.filter(F.col("kind").isNotNull()).select("instance", "kind")
    if seeds is not None:
        seed_labels = seed_labels.unionByName(
            seeds.dropna(subset=["kind", "value"]).select(
                _instance_hash("value"), "kind"
            )
        )
    edges = mentions.select(
        F.explode("patterns").alias("pattern"), "instance", "ruled_out"
    )
    labels = bootstrap(edges, seed_labels, rounds, confidence)

    labelled_mentions = lookup_join(
        mentions,
        labels.select("instance", F.col("kind").alias("learned")),
        ["instance"],
        "inner",
    )
    span = F.struct(
        "start", "end", F.coalesce("kind", "learned").alias("kind"), "origin"
    )
    spans = checkpoint(
        labelled_mentions.groupBy("digest").agg(
            F.sort_array(F.collect_set(span)).alias("spans")
        )
    )

    def build_output_fields(findings: Column) -> Column:
        return F.struct(
            F.coalesce(findings["spans"], F.array().cast(SPANS_SCHEMA)).alias(output)
        )

    return with_findings(
        docs, text_digest(sanitize_text(text)), spans, build_output_fields
    )


def redact_personal_data(docs: DataFrame, text: str = "text", **options) -> DataFrame:
    """Replace each ``find_personal_data`` span with its kind, e.g. ``[EMAIL]``. Other texts and nulls are unchanged."""

    def redact_batch(texts: pa.Array, spans: pa.Array) -> list:
        span_tuples = [
            [(span["start"], span["end"], span["kind"]) for span in doc_spans]
            for doc_spans in spans.to_pylist()
        ]
        pairs = zip(texts.to_pylist(), span_tuples)
        return [
            [
                doc
                and _replace_spans(doc, doc_spans, lambda kind, _: f"[{kind.upper()}]")
                for doc, doc_spans in pairs
            ]
        ]

    spans_col = unique_column_name("spans", docs)
    annotated_docs = find_personal_data(docs, text=text, output=spans_col, **options)
    redacted = map_texts(
        docs,
        redact_batch,
        "text string",
        F.when(F.size(spans_col) > 0, sanitize_text(text)),
        F.col(spans_col),
    )
    return annotated_docs.withColumn(
        text, F.coalesce(redacted["text"], named(text))
    ).drop(spans_col)
