"""Parameters shared by every job.

All thresholds are parameters with the documented defaults, so a whole run
(clean, score, report, train) is configured once and the same values reach
every stage.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

# Topic keywords searched in project titles and descriptions, in the order
# the analyses report them (the order also breaks ranking ties).
TOPIC_KEYWORDS: tuple[str, ...] = (
    "climate", "green", "renewable", "environment", "environmental",
    "sustainable", "sustainability", "clean", "carbon", "emission",
    "solar", "wind", "energy efficiency", "biodiversity", "forest",
    "reforestation", "conservation", "ecosystem", "pollution",
)

# The four declared policy markers, each meant to be 0 (none), 1 (significant)
# or 2 (principal).
MARKER_COLUMNS: tuple[str, ...] = (
    "ClimateMitigation", "ClimateAdaptation", "Environment", "Biodiversity",
)

# Risk labels of the rule score: high, caution, normal.
LEVEL_HIGH = "위험"
LEVEL_CAUTION = "주의"
LEVEL_NORMAL = "정상"
RISK_LEVELS: tuple[str, ...] = (LEVEL_HIGH, LEVEL_CAUTION, LEVEL_NORMAL)

# Levels of the title tool, most severe first.
TOOL_LEVELS: tuple[str, ...] = ("CRITICAL", "HIGH", "MEDIUM", "LOW", "MINIMAL")

# English function words removed before building text terms.  The list is a
# parameter of the text model; this default is a short public-domain list.
ENGLISH_STOP_WORDS: tuple[str, ...] = (
    "a", "about", "above", "after", "again", "against", "all", "also", "am",
    "an", "and", "any", "are", "as", "at", "be", "because", "been", "before",
    "being", "below", "between", "both", "but", "by", "can", "could", "did",
    "do", "does", "doing", "down", "during", "each", "either", "else", "few",
    "for", "from", "further", "had", "has", "have", "having", "he", "her",
    "here", "hers", "herself", "him", "himself", "his", "how", "however", "i",
    "if", "in", "into", "is", "it", "its", "itself", "just", "may", "me",
    "might", "more", "most", "must", "my", "myself", "neither", "no", "nor",
    "not", "now", "of", "off", "on", "once", "only", "or", "other", "our",
    "ours", "ourselves", "out", "over", "own", "same", "she", "should", "so",
    "some", "such", "than", "that", "the", "their", "theirs", "them",
    "themselves", "then", "there", "these", "they", "this", "those",
    "through", "to", "too", "under", "until", "up", "upon", "us", "very",
    "was", "we", "were", "what", "when", "where", "whether", "which", "while",
    "who", "whom", "whose", "why", "will", "with", "within", "without",
    "would", "yet", "you", "your", "yours", "yourself", "yourselves",
)


@dataclass(frozen=True)
class Params:
    """Every tunable value of the pipeline, with the documented defaults."""

    keywords: tuple[str, ...] = TOPIC_KEYWORDS
    # cleaning
    min_commitment: float = 0.0          # commitment must be strictly above
    min_title_chars: int = 6             # trimmed title length, inclusive
    max_title_chars: int = 199           # trimmed title length, inclusive
    # rule score
    investment_threshold: float = 100000.0
    high_cutoff: float = 0.9             # risk_ratio at or above -> high
    caution_cutoff: float = 0.5          # risk_ratio at or above -> caution
    text_weight: int = 40
    investment_weight: int = 35
    markers_weight: int = 25
    # organisation analysis
    min_projects: int = 10
    # text model
    stop_words: tuple[str, ...] = ENGLISH_STOP_WORDS
    vocab_size: int = 5000
    min_doc_freq: int = 2
    max_doc_freq_share: float = 0.95
    seed: int = 42
    test_share: float = 0.2
    lr_inverse_strength: float = 1.0
    lr_max_iter: int = 1000
    cv_folds: int = 5
    # outlier model
    forest_trees: int = 100
    forest_sample: int = 256
    contamination: float = 0.05
    # donor model
    gbt_rounds: int = 100
    gbt_step: float = 0.1
    gbt_depth: int = 3
    # ensemble weights: text, anomaly, inflation
    ensemble_weights: tuple[float, float, float] = (0.4, 0.3, 0.3)
    # wide title-tool features
    title_features: int = 1000
    description_features: int = 2000

    def but(self, **changes) -> "Params":
        """Return a copy with some values changed."""
        return replace(self, **changes)


DEFAULT = Params()

# Two more topics and lower level cut-offs, to see what such a change would do.
WIDER = DEFAULT.but(keywords=(*TOPIC_KEYWORDS, "water", "electrification"),
                    high_cutoff=0.6, caution_cutoff=0.35)

# The documented stricter cleaning options.
STRICT = DEFAULT.but(min_commitment=1000.0, min_title_chars=11)

