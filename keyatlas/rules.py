"""Configurable discovery rules: what to profile, and how to score and label keys."""

from dataclasses import dataclass

KEY_SUFFIXES = ("id",)


@dataclass(frozen=True)
class RegistryRules:
    """Filters that select the registry entries to profile. ``databases`` is case-sensitive; ``None`` allows all."""

    databases: tuple[str, ...] | None = None
    source_type: str = "sqlserver"
    table_type: str = "extraction"
    enabled_only: bool = True


@dataclass(frozen=True)
class ProfileRules:
    """Key column suffixes, and source types that lack the equality comparison needed for distinct counts."""

    key_suffixes: tuple[str, ...] = KEY_SUFFIXES
    uncountable_types: tuple[str, ...] = ("xml", "text", "image")


@dataclass(frozen=True)
class ScoreRules:
    """Size limits (inclusive), table name keywords that suggest a lookup, and weights of the four score terms."""

    small_max_rows: int = 10_000
    medium_max_rows: int = 1_000_000
    name_words: tuple[str, ...] = (
        "type",
        "status",
        "code",
        "category",
        "lookup",
        "reason",
    )
    size_weight: float = 0.4
    fan_in_weight: float = 0.3
    name_weight: float = 0.2
    ratio_weight: float = 0.1


@dataclass(frozen=True)
class LabelRules:
    """Minimum scores for the lookup flag and the STRONG and CANDIDATE classes.

    If ``decimals`` is set, scores are rounded before comparison so that floating-point error in a
    newly computed score cannot change its label.
    """

    flag_score: float = 0.6
    strong_score: float = 0.75
    candidate_score: float = 0.5
    decimals: int | None = None


SCORE_DECIMALS = 9
COMPUTED_SCORE_LABELS = LabelRules(decimals=SCORE_DECIMALS)
