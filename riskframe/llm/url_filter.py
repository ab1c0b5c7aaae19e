"""Allow or block pages by URL, using explicit site rules first and then a weighted vocabulary."""

import re
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from urllib.parse import unquote

import ahocorasick
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskframe.llm.workers import ship_package, text_or_empty

ALLOW, BLOCK = "allow", "block"

# Terms that indicate adult, gambling, drug-selling or piracy sites on their own.
STRICT_TERMS = frozenset(
    "camgirl camgirls cialis hentai keygen porn porno sportsbook viagra warez xxx".split()
)
# Terms that are harmless alone but indicate such sites, or advertising spam, in combination.
TOPIC_TERMS = frozenset(
    """ads adult bet bets betting cams casino crack dating escort gambling jackpot lottery nude
    payday pharmacy pills poker replica roulette sex slots spam torrent""".split()
)
# Common marketing terms, which are only a weak signal.
SPAM_TERMS = frozenset(
    "bonus buy cash cheap click discount free hot prize promo track win".split()
)

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_LOWER = "abcdefghijklmnopqrstuvwxyz"
_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"
_LETTER = re.compile(r"[^\W\d_]")


def _default_weights() -> dict[str, float]:
    return dict.fromkeys(TOPIC_TERMS, 1.0) | dict.fromkeys(SPAM_TERMS, 0.5)


@dataclass(frozen=True)
class UrlVocabulary:
    """Rejects a URL on any strict term, or on 2+ soft terms totalling at least ``soft_limit``."""

    strict: frozenset[str] = STRICT_TERMS
    soft: Mapping[str, float] = field(default_factory=_default_weights)
    soft_limit: float = 1.5


@dataclass(frozen=True)
class SiteRule:
    """An allow or block rule for a host and its subdomains, limited to the prefix ``path``."""

    verdict: str
    host: str
    path: str = "/"

    def __post_init__(self) -> None:
        if self.verdict not in (ALLOW, BLOCK):
            raise ValueError(f"A rule must {ALLOW} or {BLOCK}, not {self.verdict!r}.")

    @property
    def name(self) -> str:
        """The rule as it is written, such as ``example.com/en/``."""
        return self.host + self.path


def _match_whole_terms(automaton: ahocorasick.Automaton, url: str) -> set[str]:
    """Find terms that span a whole word, alone (``free-bets``) or concatenated (``freebets``)."""
    matches = [
        (last + 1 - len(term), last + 1, term) for last, term in automaton.iter(url)
    ]
    candidates, ends = [], set()
    for start, end, term in matches:
        if start == 0 or start in ends or not _LETTER.match(url, start - 1):
            candidates.append((start, end, term))
            ends.add(end)
    terms, starts = set(), set()
    for start, end, term in reversed(candidates):
        if end in starts or not _LETTER.match(url, end):
            terms.add(term)
            starts.add(start)
    return terms


def _match_vocabulary(url_col: Column, vocabulary: UrlVocabulary) -> Column:
    strict_terms = {term.lower() for term in vocabulary.strict}
    weights = {term.lower(): weight for term, weight in vocabulary.soft.items()}

    @F.pandas_udf(
        "strict_terms array<string>, soft_terms array<string>, soft_weight double"
    )
    def match_terms(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        automaton = ahocorasick.Automaton()
        for term in strict_terms | weights.keys():
            automaton.add_word(term, term)
        automaton.make_automaton()

        def score_url(url: str) -> tuple[list[str], list[str], float]:
            terms = (
                _match_whole_terms(automaton, unquote(url).lower())
                if len(automaton)
                else set()
            )
            soft_terms = sorted(terms & weights.keys())
            return (
                sorted(terms & strict_terms),
                soft_terms,
                float(sum(weights[term] for term in soft_terms)),
            )

        for urls in batches:
            yield pd.DataFrame(
                map(score_url, urls),
                columns=["strict_terms", "soft_terms", "soft_weight"],
            )

    return match_terms(url_col)


def _longest_matching_rule(rules: Sequence[SiteRule]) -> Column:
    host = F.concat(F.lit("."), "host")
    path = F.col("path")
    ranked_rules = sorted(
        rules,
        key=lambda rule: (-len(rule.name), -len(rule.host), rule.verdict == ALLOW),
    )
    match_exprs = (
        F.when(
            host.endswith(f".{rule.host}") & path.startswith(rule.path),
            F.struct(
                F.lit(rule.name).alias("name"), F.lit(rule.verdict).alias("verdict")
            ),
        )
        for rule in ranked_rules
    )
    return F.coalesce(
        *match_exprs, F.lit(None).cast("struct<name: string, verdict: string>")
    )


def classify_urls(
    pages: DataFrame,
    rules: Sequence[SiteRule] = (),
    vocabulary: UrlVocabulary | None = None,
) -> DataFrame:
    """Return each row's ``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and matched terms.

    The longest matching rule applies; ties go to the longer host, then to a block rule. If no rule
    matches, ``rule`` is null and the vocabulary sets the verdict. Terms are matched
    case-insensitively against the full percent-decoded URL, never inside another word, and each
    counts only once. ``vocabulary_rejects`` is populated even when a rule matches.

    A null URL, or one without ``://``, has an empty host and path. Duplicate rows and null ids are
    preserved, other columns are ignored, and empty input produces empty output.
    """
    ship_package(pages.sparkSession)
    vocabulary = vocabulary or UrlVocabulary()
    url_col = text_or_empty("url")
    parsed_df = pages.select(
        "page_id",
        F.translate(F.regexp_extract(url_col, _HOST_AND_PATH, 1), _UPPER, _LOWER).alias(
            "host"
        ),
        F.regexp_extract(url_col, _HOST_AND_PATH, 2).alias("path"),
        _match_vocabulary(url_col, vocabulary).alias("hits"),
    )
    vocabulary_rejects = (F.size("hits.strict_terms") > 0) | (
        (F.size("hits.soft_terms") > 1)
        & (F.col("hits.soft_weight") >= vocabulary.soft_limit)
    )
    return parsed_df.withColumn("fit", _longest_matching_rule(rules)).select(
        "page_id",
        "host",
        "path",
        F.col("fit.name").alias("rule"),
        F.coalesce(
            "fit.verdict", F.when(vocabulary_rejects, BLOCK).otherwise(ALLOW)
        ).alias("verdict"),
        "hits.*",
        vocabulary_rejects.alias("vocabulary_rejects"),
    )
