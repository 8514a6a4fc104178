"""Detect credentials in text and classify them as live or example by how widely they occur.

A tutorial key appears under many unrelated owners. A leaked key appears under only one or two,
even if many of their repositories contain it. Only hashes of the values are stored and compared.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_prepend,
    coalesce,
    col,
    collect_list,
    concat,
    contains,
    count,
    exists,
    greatest,
    lit,
    posexplode_outer,
    regexp_extract_all,
    regexp_replace,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    unhex,
    when,
    zip_with,
)

from fraudmart.llm.expressions import (
    bind_once,
    find_match_spans,
    null_to_empty,
    record,
    prefix_scan,
    unique_column_name,
)
from fraudmart.operators.joins import skew_join
from fraudmart.scratch import materialize

LIVE = "live"
EXAMPLE = "example"
PLACEHOLDER = "placeholder"
_PLACEHOLDER_PATTERN = (
    r"(?i)example|change_?me|placeholder|redacted|dummy|^your[_.-]|x{6}|^(.)\1*+$"
    r"|^(?:password|secret|string|required|undefined)\.?$"
)
_CHUNK_CHARS = 1024


@dataclass(frozen=True)
class Detector:
    """Regex detector for one ``kind`` of secret: a non-secret ``lead`` prefix, then a ``value``.

    Spans cover only the value and are dropped if shorter than ``min_length``. If ``hints`` is set,
    only texts containing at least one of those substrings are searched.
    """

    kind: str
    value: str
    lead: str = ""
    min_length: int = 1
    hints: tuple[str, ...] = ()

    def spans_in(self, text: Column, rank: int) -> Column:
        def to_span(match: Column) -> Column:
            value = regexp_replace(match["match"], f"^(?:{self.lead})", "")
            start = match["end"] - F.length(value)
            return record(
                start=start,
                rank=rank,
                end=match["end"],
                kind=self.kind,
                value=value,
                match_start=match["start"],
            )

        pattern = lit(f"(?:{self.lead})(?:{self.value})" if self.lead else self.value)
        spans = F.filter(
            transform(find_match_spans(text, pattern), to_span),
            lambda span: F.length(span["value"]) >= self.min_length,
        )
        if not self.hints:
            return spans
        has_hint = exists(lit(list(self.hints)), lambda hint: contains(text, hint))
        return when(has_hint, spans).otherwise(array())


DETECTORS = (
    Detector(
        "assign",
        r"[A-Za-z0-9+/_.=-]+",
        lead=r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?""",
        min_length=6,
        hints=(":", "="),
    ),
    Detector("access", r"AKIA[A-Z0-9]{16,}", hints=("AKIA",)),
    Detector("hex", r"[0-9a-f]{24,}"),
    Detector(
        "private_key",
        r"-----BEGIN [A-Z ]{0,24}PRIVATE KEY-----[A-Za-z0-9+/=\s]*+-----END [A-Z ]{0,40}-----",
        hints=("PRIVATE KEY",),
    ),
    Detector(
        "vendor",
        r"\b(?:gh[pousr]_|github_pat_|glpat-|xox[abprs]-|[rs]k_live_|npm_|hf_)[A-Za-z0-9_-]{20,}",
        hints=("_", "-"),
    ),
    Detector("jwt", r"(?<![\w-])eyJ[\w-]{8,}+\.[\w-]{8,}+\.[\w-]{8,}+", hints=("eyJ",)),
    Detector("bearer", r"[\w.~+/-]{20,}+=*", lead=r"Bearer\x20+", hints=("Bearer ",)),
    Detector(
        "url_password", r"[^\s/@]{4,}+(?=@)", lead=r"://[^\s/:@]*+:", hints=("://",)
    ),
)


@dataclass(frozen=True)
class SecretPolicy:
    """The ``repository`` and ``owner`` column names and the thresholds for example values.

    A value is an example if it occurs in at least ``example_repositories`` repositories across at
    least ``example_owners`` owners. Nulls are not counted, so they never make a value look safe.
    """

    repository: str = "doc_id"
    owner: str = "source"
    example_repositories: int = 20
    example_owners: int = 10
    detectors: tuple[Detector, ...] = DETECTORS


def find_secret_candidates(
    text: Column | str, detectors: tuple[Detector, ...] = DETECTORS
) -> Column:
    """Return each detector's leftmost non-overlapping matches, by start and then detector order.

    ``start`` (inclusive) and ``end`` (exclusive) are the value's zero-based code point offsets. The
    full match, including the prefix, begins at ``match_start``.
    """

    def to_hashed_candidate(span: Column) -> Column:
        return record(
            kind=span["kind"],
            start=span["start"],
            end=span["end"],
            value_hash=sha2(span["value"], 256),
            is_placeholder=span["value"].rlike(_PLACEHOLDER_PATTERN),
            match_start=span["match_start"],
        )

    spans = (
        detector.spans_in(null_to_empty(text), rank)
        for rank, detector in enumerate(detectors)
    )
    return transform(sort_array(concat(*spans)), to_hashed_candidate)


def count_repositories_and_owners(occurrences: DataFrame) -> DataFrame:
    """Compute ``n_repositories`` and ``n_owners`` per ``value_hash`` using staged aggregation."""
    return (
        occurrences.select("value_hash", "owner", "repository")
        .distinct()
        .groupBy("value_hash", "owner")
        .agg(count("repository").alias("repositories"))
        .groupBy("value_hash")
        .agg(
            F.sum("repositories").alias("n_repositories"),
            count("owner").alias("n_owners"),
        )
    )


def with_secrets(
    documents: DataFrame,
    policy: SecretPolicy = SecretPolicy(),
    output_col: str = "secrets",
) -> DataFrame:
    """Add the secret candidates in each full ``text``, with ownership counts and a ``verdict``.

    The verdict is "example" for widely copied values, "placeholder" for obvious dummy values, and
    "live" otherwise. Null or empty texts have no candidates. Duplicate rows are kept but count as
    one repository. Other columns are preserved; an existing ``output_col`` is replaced.
    """
    # Identical texts have identical findings, so the digest is a join key even without a usable id.
    digest = unhex(sha2(null_to_empty("text"), 256))
    occurrences = materialize(
        documents.select(
            digest.alias("digest"),
            col(policy.repository).alias("repository"),
            col(policy.owner).alias("owner"),
            find_secret_candidates("text", policy.detectors).alias("spans"),
        )
        .select(
            "digest",
            "repository",
            "owner",
            posexplode_outer("spans").alias("place", "span"),
        )
        .filter("place IS NOT NULL")
        .select("digest", "repository", "owner", "place", "span.*")
    )
    is_example = (col("n_repositories") >= policy.example_repositories) & (
        col("n_owners") >= policy.example_owners
    )
    verdict = (
        when(is_example, EXAMPLE)
        .when(col("is_placeholder"), PLACEHOLDER)
        .otherwise(LIVE)
    )
    finding = struct(
        *("place", "kind", "start", "end", "value_hash"),
        *("n_repositories", "n_owners", verdict.alias("verdict"), "match_start"),
    )
    key = unique_column_name(documents, "digest")
    spans = occurrences.drop("repository", "owner").distinct()
    findings = materialize(
        skew_join(spans, count_repositories_and_owners(occurrences), "value_hash")
        .groupBy(col("digest").alias(key))
        .agg(sort_array(collect_list(finding)).alias(output_col))
    )
    joined = skew_join(
        documents.drop(output_col).withColumn(key, digest), findings, key, "left"
    )
    return joined.withColumn(output_col, coalesce(output_col, array())).drop(key)


def redact_secrets(
    documents: DataFrame,
    policy: SecretPolicy = SecretPolicy(),
    verdicts: tuple[str, ...] = (LIVE,),
    mask: str = "<SECRET>",
) -> DataFrame:
    """Mask the secrets in ``text`` whose verdict is in ``verdicts``, keeping every row.

    Overlapping values share one mask. All other text, including nulls, is unchanged.
    """
    secrets_col = unique_column_name(documents, "secrets")
    to_redact = transform(
        F.filter(secrets_col, lambda secret: secret["verdict"].isin(*verdicts)),
        lambda secret: record(start=secret["start"], end=secret["end"]),
    )
    masked = bind_once(
        sort_array(to_redact), lambda spans: _mask_spans(col("text"), spans, mask)
    )
    text = when(size(to_redact) > 0, masked).otherwise(col("text"))
    return (
        with_secrets(documents, policy, secrets_col)
        .withColumn("text", text)
        .drop(secrets_col)
    )


def _mask_spans(text: Column, spans: Column, mask: str) -> Column:
    """Redact the sorted spans by joining the text segments around them with ``mask``."""
    segments = zip_with(
        array_prepend(prefix_scan(spans["end"], greatest), 0),
        array_append(spans["start"], F.length(text)),
        lambda start, end: record(start=start, end=end),
    )
    unmasked = F.filter(segments, lambda segment: segment["start"] <= segment["end"])

    # substr scans from the start of the string, so use chunks to avoid a rescan for every segment.
    def slice_text(segment: Column, chunks: Column) -> Column:
        start = segment["start"]
        length = segment["end"] - segment["start"]
        covering_chunks = F.slice(
            chunks,
            (start / _CHUNK_CHARS).cast("int") + 1,
            (length / _CHUNK_CHARS).cast("int") + 2,
        )
        return array_join(covering_chunks, "").substr(start % _CHUNK_CHARS + 1, length)

    return bind_once(
        regexp_extract_all(text, lit(f"(?s).{{1,{_CHUNK_CHARS}}}"), 0),
        lambda chunks: array_join(
            transform(unmasked, lambda s: slice_text(s, chunks)), mask
        ),
    )
