"""Fingerprints of documents as Merkle trees over paragraphs and sections.

A paragraph's hash covers its text, a section's the hashes of its paragraphs, and the root those
of the sections, so two texts are equal if their roots are. Below the paragraphs stand short codes
of their sentences, which tell how much two texts share and where they differ.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Texts are cut behind these, so no character is lost: blank lines, line ends, and the ends of sentences.
SECTION_END = r"(?<=\n[ \t\r]{0,8}\n)(?!\z)"
PARAGRAPH_END = r"(?<=\n)(?!\z)"
SENTENCE_END = r"(?<=[.!?][^\p{L}\p{N}\s]{0,4}\s)(?!\z)"


def fingerprint(text: Column) -> Column:
    """`root:codes`. Codes of sentences are joined by `-`, of paragraphs by `.`, and of sections by `/`. A null text counts as empty."""

    def codes(paragraph: Column) -> Column:
        return F.array_join(F.transform(F.split(paragraph, SENTENCE_END), lambda s: F.lower(F.hex(F.crc32(s.cast("binary"))))), "-")

    def section(text: Column) -> Column:
        paragraphs = F.transform(F.split(text, PARAGRAPH_END), lambda p: F.struct(F.md5(p.cast("binary")).alias("hash"), codes(p).alias("codes")))
        return F.transform(F.array(paragraphs), lambda ps: F.struct(F.md5(F.array_join(ps["hash"], "").cast("binary")).alias("hash"), F.array_join(ps["codes"], ".").alias("codes")))[0]

    sections = F.transform(F.split(F.coalesce(text, F.lit("")), SECTION_END), section)
    whole = F.transform(F.array(sections), lambda s: F.concat(F.sha2(F.array_join(s["hash"], ""), 256), F.lit(":"), F.array_join(s["codes"], "/")))
    return whole[0]


def likeness(one: Column, other: Column) -> Column:
    """0 to 1: 1 for equal roots, otherwise twice the share of sentence codes that both fingerprints have."""

    def codes(value: Column) -> Column:
        return F.array_distinct(F.split(F.substring_index(value, ":", -1), "[-./]"))

    a, b = codes(one), codes(other)
    return F.when(one == other, F.lit(1.0)).otherwise(F.lit(2.0) * F.size(F.array_intersect(a, b)) / (F.size(a) + F.size(b)))


def changed_paragraphs(one: Column, other: Column) -> Column:
    """The numbers, from 0, of the first text's paragraphs that the second doesn't have: where it was edited."""
    a, b = (F.split(F.substring_index(v, ":", -1), "[./]") for v in (one, other))
    missing = F.array_except(a, b)
    return F.filter(F.transform(a, lambda p, i: F.when(F.array_contains(missing, p), i)), lambda i: i.isNotNull())


def compare_versions(texts: DataFrame) -> DataFrame:
    """Fingerprint texts and compare them with an edited version and with another text.

    `texts` has doc_id, text, edited_text and next_text. Returns doc_id, n_chars, edited_sha256, fingerprint,
    edited_fingerprint, near_edited and near_next, the likeness to either. Null texts count as empty.
    """
    prints = texts.select(
        "doc_id",
        F.length(F.coalesce("text", F.lit(""))).cast("long").alias("n_chars"),
        F.sha2(F.coalesce("edited_text", F.lit("")), 256).alias("edited_sha256"),
        fingerprint(F.col("text")).alias("fingerprint"),
        fingerprint(F.col("edited_text")).alias("edited_fingerprint"),
        fingerprint(F.col("next_text")).alias("next_fingerprint"),
    )
    return prints.select(
        *prints.columns[:5],
        likeness(F.col("fingerprint"), F.col("edited_fingerprint")).alias("near_edited"),
        likeness(F.col("fingerprint"), F.col("next_fingerprint")).alias("near_next"),
    )
