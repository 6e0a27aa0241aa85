"""Secret scanning that links the parts of a credential, using built-in Spark functions.

Strong candidates are reported on their own. Weak candidates, such as a username, a random-looking token or a database
address, are far more common and are reported only if the same scope contains a complementary part: a secret pairs
with an identifier or an endpoint, and vice versa. By default, parts are linked across their whole scope. If the caller
sets a maximum distance, an interval join finds the nearby parts.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.llm.corpus import empty_if_null
from ledgerflow.llm.spans import let, mask_spans, find_matches, prefix_scan
from ledgerflow.runtime import materialize

IDENTIFIER = "identifier"
SECRET = "secret"
ENDPOINT = "endpoint"


@dataclass(frozen=True)
class CredentialPartKind:
    """A kind of credential part. Matches that fail ``accepts`` are dropped; ``strong`` ones need no linked part.

    If ``marks`` is set, every match contains one of those substrings, so a cheap prefilter can skip most texts.
    """

    name: str
    role: str
    pattern: str
    marks: tuple[str, ...] = ()
    strong: bool = False
    accepts: Callable[[Column], Column] = lambda value: F.lit(True)


_ASSIGNMENT_PATTERN = r"""["']?\x20*+[:=]\x20*+["']?"""
_SECRET_NAME_PATTERN = (
    f"(?i:password|passwd|secret|token|api_?key){_ASSIGNMENT_PATTERN}"
)


def _build_setting_kind(
    name: str, role: str, key_pattern: str, value: str
) -> CredentialPartKind:
    return CredentialPartKind(
        name,
        role,
        f"(?<![A-Za-z0-9])(?i:{key_pattern}){_ASSIGNMENT_PATTERN}{value}",
        (":", "="),
    )


def _has_long_value(assignment: Column) -> Column:
    return assignment.rlike(f"""^{_SECRET_NAME_PATTERN}[^"']{{6}}""")


def _looks_random(value: Column) -> Column:
    return value.rlike("[0-9]") & value.rlike("[a-z]") & value.rlike("[A-Z]")


KINDS = (
    CredentialPartKind(
        "assign",
        SECRET,
        f"{_SECRET_NAME_PATTERN}[A-Za-z0-9+/_.=-]+",
        (":", "="),
        strong=True,
        accepts=_has_long_value,
    ),
    CredentialPartKind(
        "access", IDENTIFIER, "AKIA[A-Z0-9]{16,}", ("AKIA",), strong=True
    ),
    CredentialPartKind("hex", SECRET, "[0-9a-f]{24,}", strong=True),
    _build_setting_kind(
        "account",
        IDENTIFIER,
        "user(?:_?name)?|login|uid|(?:client|account|app|tenant|key)[_-]?s?id",
        r"[\w@.-]{2,}",
    ),
    _build_setting_kind(
        "passphrase",
        SECRET,
        "pwd?|pass(?:phrase|code)?|key|auth|credentials?",
        r"""[^\s"',;]{4,}""",
    ),
    CredentialPartKind(
        "opaque",
        SECRET,
        "(?<![A-Za-z0-9+/_.:-])[A-Za-z0-9+/_-]{20,}+={0,2}",
        accepts=_looks_random,
    ),
    CredentialPartKind(
        "url_login", SECRET, r"(?<=://)[^\s/:@]++:[^\s/@]++(?=@)", ("://",)
    ),
    CredentialPartKind(
        "url",
        ENDPOINT,
        r"""(?<![A-Za-z0-9+])[a-z][a-z0-9+]{1,20}+://[^\s"'<>]++""",
        ("://",),
    ),
    _build_setting_kind(
        "host",
        ENDPOINT,
        "host(?:name)?|server|endpoint",
        "[A-Za-z0-9._-]{3,}+(?::[0-9]++)?",
    ),
)

# Scope delimiters: a blank line, a config file section header, a document separator or a code fence.
_SCOPE_END = r"\n[\x20\t\r]*+(?:(?=\n)|\[[^\]\n]*+\]|---|```)"


def find_secrets(
    docs: DataFrame,
    keep_cols: Sequence[str] = ("doc_id",),
    max_distance: int | None = None,
) -> DataFrame:
    """Return each document's ``keep_cols`` and detected ``spans``, sorted by start offset and then by KINDS order.

    Each span has a ``start``, ``end`` and ``kind``, plus ``strong`` and ``linked`` flags, at least one of which is
    true. A span is linked if its scope contains a complementary part, within ``max_distance`` code points if set.
    Spans of different kinds can overlap.

    Texts are scanned in full, and null or empty text has no spans. Rows are scanned independently, even with null or
    duplicate ids. Empty input returns no rows. Other columns are ignored, and a kept ``spans`` column is overwritten.
    """
    candidates_df = docs.select(
        F.struct(*(docs[f"`{name}`"] for name in keep_cols)).alias("kept"),
        _parts(empty_if_null()),
    )
    # Materialize so that the generated row ids stay stable across retries.
    scanned_df = materialize(
        candidates_df.withColumn("row", F.monotonically_increasing_id()),
        "credential-parts",
    )
    parts_df = scanned_df.filter(F.size("parts") > 1).select(
        "row", F.posexplode("parts").alias("index", "part")
    )
    parts_df = parts_df.select("row", "index", "part.*")
    flagged_df = (
        _mark_linked_in_scope(parts_df)
        if max_distance is None
        else _mark_linked_within(parts_df, max_distance)
    )

    def build_span(part: Column, is_linked: Column) -> Column:
        fields = (part[name].alias(name) for name in ("start", "end", "kind", "strong"))
        return F.struct(*fields, is_linked.alias("linked"))

    indexed_span = F.struct(
        "index",
        build_span(F.struct("start", "end", "kind", "strong"), F.col("linked")).alias(
            "span"
        ),
    )
    spans_df = flagged_df.groupBy("row").agg(
        F.sort_array(F.collect_list(indexed_span))["span"].alias("spans")
    )
    multi_part_df = (
        scanned_df.filter(F.size("parts") > 1)
        .join(spans_df, "row")
        .select("kept", "spans")
    )
    unlinked_spans = F.transform("parts", lambda part: build_span(part, F.lit(False)))
    combined_df = multi_part_df.union(
        scanned_df.filter(F.size("parts") <= 1).select("kept", unlinked_spans)
    )
    reported_spans = F.filter("spans", lambda span: span.strong | span.linked)
    return combined_df.select(
        F.col("kept").withField("spans", reported_spans).alias("kept")
    ).select("kept.*")


def redact_secrets(docs: DataFrame, max_distance: int | None = None) -> DataFrame:
    """Mask every span that ``find_secrets`` detects in ``text``. Null texts and other columns are unchanged."""
    nested_df = docs.select(F.struct("*").alias("document"), "text")
    secrets_df = find_secrets(nested_df, ["document"], max_distance)
    redacted_doc = F.col("document").withField(
        "text", mask_spans(F.col("document.text"), F.col("spans"))
    )
    return secrets_df.select(redacted_doc.alias("document")).select("document.*")


def _parts(text: Column) -> Column:
    """Extract candidates of all kinds from a text, sorted by position and tagged with their ``scope`` number."""

    def tag_matches(
        matches: Column, rank: int, name: str, role: str, is_strong: bool
    ) -> Column:
        kind_fields = (
            F.lit(name).alias("kind"),
            F.lit(role).alias("role"),
            F.lit(is_strong).alias("strong"),
        )
        return F.transform(
            matches,
            lambda match: F.struct(
                match.start.alias("start"),
                F.lit(rank),
                match.end.alias("end"),
                *kind_fields,
            ),
        )

    def find_candidates(rank: int, kind: CredentialPartKind) -> Column:
        matches = find_matches(
            text,
            kind.pattern,
            reduce(or_, map(text.contains, kind.marks)) if kind.marks else None,
        )
        return tag_matches(
            F.filter(matches, lambda match: kind.accepts(match.value)),
            rank,
            kind.name,
            kind.role,
            kind.strong,
        )

    def number_scopes(events: Column) -> Column:
        scope_ids = prefix_scan(
            F.transform(events, lambda event: (event.kind == "").cast("int")),
            lambda a, b: a + b,
        )
        scoped_events = F.zip_with(
            events,
            scope_ids,
            lambda event, scope_id: event.withField("scope", scope_id),
        )
        return F.filter(scoped_events, lambda event: event.kind != "")

    def assign_scopes(candidates: Column) -> Column:
        delimiters = tag_matches(
            find_matches(text, _SCOPE_END, F.size(candidates) > 1), -1, "", "", False
        )
        return let(F.sort_array(F.concat(candidates, delimiters)), number_scopes)

    return let(
        F.concat(*(find_candidates(rank, kind) for rank, kind in enumerate(KINDS))),
        assign_scopes,
    ).alias("parts")


def _mark_linked_in_scope(parts_df: DataFrame) -> DataFrame:
    """Flag each part as ``linked`` if its scope contains both a secret and a part with another role."""
    scope_window = Window.partitionBy("row", "scope")
    is_secret = F.col("role") == SECRET
    return parts_df.withColumn(
        "linked",
        F.bool_or(is_secret).over(scope_window)
        & F.bool_or(~is_secret).over(scope_window),
    )


def _mark_linked_within(parts_df: DataFrame, max_distance: int) -> DataFrame:
    """Flag each part as ``linked`` if its scope contains a complementary part within ``max_distance``.

    Offsets are bucketed into bins of width ``max_distance + 1``, and parts are joined only on the bins within their
    range. Matches of one kind don't overlap, so the number of parts per bin is bounded regardless of document size.
    """

    def explode_bins(first: Column, last: Column) -> Column:
        return F.explode(
            F.sequence(
                F.floor(first / (max_distance + 1)), F.floor(last / (max_distance + 1))
            )
        ).alias("cell")

    start = F.col("start")
    end = F.col("end")
    is_secret = F.col("role") == SECRET
    probe_df = parts_df.select(
        "*",
        explode_bins(start - max_distance, end + max_distance),
        (~is_secret).alias("wants_secret"),
    )
    binned_df = parts_df.select(
        "row",
        "scope",
        "start",
        "end",
        explode_bins(start, end),
        is_secret.alias("wants_secret"),
    )
    # A bin is narrower than a part's search range, so comparing against the bin's min start and max end is sufficient.
    join_keys = ["row", "scope", "cell", "wants_secret"]
    extents_df = binned_df.groupBy(*join_keys).agg(
        F.min("start").alias("first"), F.max("end").alias("last")
    )
    is_in_range = (F.col("first") <= end + max_distance) & (
        F.col("last") >= start - max_distance
    )
    return (
        probe_df.join(extents_df, join_keys, "left")
        .groupBy(*parts_df.columns)
        .agg((F.count_if(is_in_range) > 0).alias("linked"))
    )
