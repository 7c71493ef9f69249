"""Allow or block URLs using explicit rules, falling back to a weighted vocabulary when no rule matches."""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from urllib.parse import unquote

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    lit,
    regexp_extract,
    struct,
    translate,
    when,
)

from foliowalk.llm.batches import BatchTransform, to_byte_strings, with_computed_columns

# Terms for which a single match identifies an adult, gambling, pharmacy spam or piracy site.
STRICT_TERMS = (
    "casino",
    "casinos",
    "cialis",
    "hentai",
    "keygen",
    "porn",
    "porno",
    "sportsbook",
    "viagra",
    "warez",
    "xxx",
)
# Terms that also appear on benign sites, weighted by signal strength.
SOFT_TERMS = {
    "ads": 0.5,
    "adult": 0.7,
    "bet": 0.6,
    "bets": 0.7,
    "betting": 0.7,
    "bonus": 0.4,
    "cams": 0.6,
    "cheap": 0.4,
    "click here": 0.6,
    "crack": 0.6,
    "dating": 0.5,
    "escort": 0.7,
    "farm": 0.2,
    "free": 0.3,
    "jackpot": 0.7,
    "loans": 0.5,
    "nude": 0.8,
    "payday": 0.6,
    "pharmacy": 0.5,
    "pills": 0.7,
    "poker": 0.7,
    "replica": 0.6,
    "sex": 0.8,
    "slots": 0.6,
    "spam": 0.8,
    "torrent": 0.6,
    "track": 0.5,
    "win": 0.3,
    "x": 0.3,
}

_HOST_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_SEPARATORS = re.compile(r"[\W_]+")


@dataclass(frozen=True)
class UrlRule:
    """Allows or blocks URLs with the prefix ``path`` on a lowercase host and all its subdomains."""

    verdict: str
    host: str
    path: str = "/"

    def __post_init__(self) -> None:
        if self.verdict not in ("allow", "block") or not self.host:
            raise ValueError("a rule needs a host and the verdict allow or block")

    @property
    def name(self) -> str:
        return self.host + self.path


@dataclass(frozen=True)
class UrlVocabulary:
    """Terms and thresholds for blocking URLs.

    A URL is blocked if it matches any strict term, or at least ``min_soft_hits`` distinct soft terms with a total
    weight of at least ``min_soft_weight``.
    """

    strict: Sequence[str] = STRICT_TERMS
    soft: Mapping[str, float] = field(default_factory=SOFT_TERMS.copy)
    min_soft_hits: int = 2
    min_soft_weight: float = 1.0


def classify_urls(
    pages: DataFrame,
    rules: Sequence[UrlRule] = (),
    vocabulary: UrlVocabulary | None = None,
) -> DataFrame:
    """Classify the ``url`` column in one pass without a shuffle.

    Adds or replaces these columns:

    - ``host``, with A-Z lowercased, and ``path``. Both are empty if the URL is null or has no ``://``.
    - ``rule``: the longest matching rule, or null. Ties go to the rule listed first.
    - ``strict_hits`` and ``soft_hits``: the sorted, distinct terms found in the full URL, and ``soft_weight``. The URL
      is percent-decoded and lowercased first. A term must not be adjacent to a letter, so ``essex`` does not match.
    - ``verdict``: taken from the matching rule, or else the vocabulary. A null or empty URL has no hits and is allowed.

    Rows are processed independently, so duplicates are preserved and empty input returns an empty DataFrame.
    """
    vocabulary = vocabulary or UrlVocabulary()
    hits_schema = (
        "strict_hits array<string>, soft_hits array<string>, soft_weight double"
    )
    hits_df = with_computed_columns(
        pages, "url", hits_schema, lambda: _make_term_matcher(vocabulary)
    )

    url = coalesce("url", lit(""))
    host = translate(regexp_extract(url, _HOST_PATH_PATTERN, 1), _UPPER, _UPPER.lower())
    parsed_df = hits_df.withColumns(
        {"host": host, "path": regexp_extract(url, _HOST_PATH_PATTERN, 2)}
    )

    rule = _match_longest_rule(rules)
    meets_soft_thresholds = (F.size("soft_hits") >= vocabulary.min_soft_hits) & (
        col("soft_weight") >= vocabulary.min_soft_weight
    )
    term_verdict = when(
        (F.size("strict_hits") > 0) | meets_soft_thresholds, "block"
    ).otherwise("allow")
    return parsed_df.withColumns(
        {"rule": rule["name"], "verdict": coalesce(rule["verdict"], term_verdict)}
    )


def _match_longest_rule(rules: Sequence[UrlRule]) -> Column:
    dotted_host = concat(lit("."), col("host"))
    rule_matches = [
        when(
            dotted_host.endswith(f".{rule.host}") & col("path").startswith(rule.path),
            struct(lit(rule.name).alias("name"), lit(rule.verdict).alias("verdict")),
        )
        for rule in sorted(rules, key=lambda rule: -len(rule.name))
    ]
    return coalesce(
        *rule_matches, lit(None).cast("struct<name: string, verdict: string>")
    )


def _normalize_text(text: str) -> str:
    """Lowercase and collapse each run of separators to a space, so ``click-here`` and ``Click_Here`` compare equal."""
    return _SEPARATORS.sub(" ", text.lower()).strip()


def _make_term_matcher(vocabulary: UrlVocabulary) -> BatchTransform:
    automaton = ahocorasick.Automaton()
    for term in (*vocabulary.soft, *vocabulary.strict):
        automaton.add_word(_normalize_text(term), (len(_normalize_text(term)), term))
    automaton.make_automaton()
    strict_terms = frozenset(vocabulary.strict)

    def find_terms(url: bytes) -> set[str]:
        text = f" {_normalize_text(unquote(url))} "
        matches = automaton.iter(text) if len(automaton) else ()
        return {
            term
            for end, (size, term) in matches
            if not (text[end - size].isalpha() or text[end + 1].isalpha())
        }

    def match_batch(urls: pa.Array) -> list[pa.Array]:
        hits = [find_terms(url) for url in to_byte_strings(urls)]
        soft_hits = [sorted(terms - strict_terms) for terms in hits]
        return [
            pa.array(
                [sorted(terms & strict_terms) for terms in hits], pa.list_(pa.string())
            ),
            pa.array(soft_hits, pa.list_(pa.string())),
            pa.array(
                [
                    round(sum(vocabulary.soft[term] for term in terms), 9)
                    for terms in soft_hits
                ],
                pa.float64(),
            ),
        ]

    return match_batch
