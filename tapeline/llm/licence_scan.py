"""Licence detection by the digest of a text's canonical form.

The canonical form keeps only letters and digits, is lowercased, normalizes spelling, and omits
copyright lines and list numbering. It is unaffected by line wrapping, comment markers or the
copyright holder, but changes if any word does. Documents and known licences are normalized with
the same expressions and matched with a hash join on SHA-256.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_prepend,
    col,
    collect_set,
    explode,
    expr,
    lit,
    lower,
    octet_length,
    posexplode,
    regexp_replace,
    replace,
    sha2,
    sort_array,
    split,
    unhex,
)

from tapeline.llm.batches import select_id_and_text, sanitize_text
from tapeline.operators.joins import join_lookup
from tapeline.session import materialize

# Maps variant spellings, or their stems, to the canonical spelling.
_SPELLINGS = {
    "&": "and",
    "acknowledgement": "acknowledgment",
    "analogue": "analog",
    "analyse": "analyze",
    "artefact": "artifact",
    "authoris": "authoriz",
    "behaviour": "behavior",
    "cancelled": "canceled",
    "catalogue": "catalog",
    "centre": "center",
    "favour": "favor",
    "fulfill": "fulfil",
    "https": "http",
    "judgement": "judgment",
    "labelled": "labeled",
    "labour": "labor",
    "licenc": "licens",
    "offence": "offense",
    "organis": "organiz",
    "owner": "holder",
    "practis": "practic",
    "programme": "program",
    "recognis": "recogniz",
    "utilis": "utiliz",
    "whilst": "while",
    "wilful": "willful",
}
_LINE_START = r"(?m)^[^\p{L}\p{N}\n©]*+"
_YEAR = r"(?:\d{4}|[<\[{](?:year|yyyy))"
_COPYRIGHT_LINE = (
    rf"(?:copyright[ \t:]*(?:\(c\)|©|{_YEAR})|©|(?<=\()c\)[ \t]*{_YEAR}).*"
    r"(?:[^\p{L}\p{N}]*+all rights reserved)?"
)
_LIST_NUMBER = r"(?:\d{1,2}|[a-z]|[ivx]{2,4})[.)](?=[ \t])"


def scan_licences(
    docs: DataFrame, licences: DataFrame, digests: DataFrame | None = None
) -> DataFrame:
    """Return ``doc_id, licences, is_licence_text`` for every distinct id, including null.

    ``licences`` has ``licence_id, text``, with any number of variants per licence. A variant must
    match either a document's entire text, which sets ``is_licence_text``, or one entire line. The
    result lists the matching licence ids in sorted order, including all that share a variant. A
    text that is null, empty or only a copyright line has no matches.

    ``digests`` adds variants available only as precomputed ``compute_licence_digests`` output.
    """
    known = compute_licence_digests(licences)
    known = materialize(
        (known if digests is None else known.unionByName(digests)).distinct()
    )
    min_length, max_length = known.agg(F.min("length"), F.max("length")).first()

    # A generator is evaluated once; a plain expression would be re-evaluated at every reference.
    lines = explode(array(normalize_lines(col("text")))).alias("lines")
    canonical_forms = array_prepend(split("lines", "\n"), _join_lines(col("lines")))
    candidates = (
        select_id_and_text(docs)
        .select("doc_id", lines)
        .select("doc_id", posexplode(canonical_forms).alias("line", "form"))
        .filter(octet_length("form").between(lit(min_length), lit(max_length)))
        .select("doc_id", "line", _digest("form"))
    )
    matches = join_lookup(candidates, known.drop("length"), ["digest"])
    all_doc_ids = docs.select(col("doc_id").cast("long"))
    return (
        matches.unionByName(all_doc_ids, allowMissingColumns=True)
        .groupBy("doc_id")
        .agg(
            sort_array(collect_set("licence_id")).alias("licences"),
            expr("any(line <=> 0) AS is_licence_text"),
        )
    )


def compute_licence_digests(licences: DataFrame) -> DataFrame:
    """Return ``licence_id, digest, length``, skipping null ids and empty canonical forms."""
    return (
        licences.select(
            "licence_id", _join_lines(normalize_lines(sanitize_text())).alias("form")
        )
        .filter("form != '' AND licence_id IS NOT NULL")
        .select("licence_id", _digest("form"), octet_length("form").alias("length"))
    )


def normalize_lines(text: Column) -> Column:
    """Convert each line to its canonical form, preserving line feeds."""
    text = regexp_replace(
        lower(text), f"{_LINE_START}(?:{_COPYRIGHT_LINE}|{_LIST_NUMBER})", ""
    )
    for variant, canonical in _SPELLINGS.items():
        text = replace(text, lit(variant), lit(canonical))
    return regexp_replace(text, r"[^\p{L}\p{N}\n]+", "")


def _join_lines(lines: Column) -> Column:
    return replace(lines, lit("\n"))


def _digest(column_name: str) -> Column:
    return unhex(sha2(column_name, 256)).alias("digest")
