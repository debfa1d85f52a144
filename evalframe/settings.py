"""Constants, limits and job settings shared across the library."""

from dataclasses import dataclass

# Run stages: before and after fine-tuning.
BASE = "base"
POST = "post"
STAGES = (BASE, POST)

# Dataset splits.
TRAIN = "train"
VALIDATION = "validation"
HELD_OUT = "golden_eval"

# Stored metric names, in evaluation order.
RELEVANCY = "AnswerRelevancyMetric"
CORRECTNESS = "Correctness"
FAITHFULNESS = "FaithfulnessMetric"
CONTEXTUAL_RELEVANCY = "ContextualRelevancyMetric"
ANSWER_METRICS = (RELEVANCY, CORRECTNESS)
CONTEXT_METRICS = (FAITHFULNESS, CONTEXTUAL_RELEVANCY)

# Key columns for cases, scores, judge attempts and splits.
CASE_KEY = ["run_id", "idx"]
SCORE_KEY = ["run_id", "stage", "idx", "metric"]
ATTEMPT_KEY = ["call_id", "attempt"]
SPLIT_KEY = ["dataset_id", "split"]

# Evaluation defaults.
SEED = 42
SAMPLE_SIZE = 54
PASS_THRESHOLD = 0.7
CONTEXT_COVERAGE_PERCENT = 80
SEQUENCE_LIMIT = 1024
MAX_NEW_TOKENS = 256

# Fine-tuning defaults.
WARMUP_PERCENT = 3
CHECKPOINT_INTERVAL = 5
CHECKPOINTS_TO_KEEP = 3

# Retry policy for judge calls. Attempt numbers are zero-based.
LAST_ATTEMPT = 4
RATE_LIMIT_WAIT_SECONDS = 20
RETRY_WAIT_SECONDS = 5

# Maximum number of model or judge results per commit. An interruption loses at most one batch.
BATCH_ROWS = 1_000_000


@dataclass(frozen=True)
class EvalSettings:
    """Question sampling settings and pass threshold for an evaluation.

    If set, ``per_category`` is the number of questions sampled from each category and overrides ``sample_size``.
    """

    split: str = HELD_OUT
    sample_size: int = SAMPLE_SIZE
    seed: int = SEED
    threshold: float = PASS_THRESHOLD
    per_category: int | None = None


@dataclass(frozen=True)
class ReportSettings:
    """Score thresholds and case limits for a post-tuning report.

    ``skip_unchanged`` skips scoring for runs whose fine-tuned answers all match the baseline.
    """

    threshold: float = PASS_THRESHOLD
    best_from: float = 0.6
    ranked_cases: int = 5
    inspected_cluster: str = "B"
    inspected_cases: int = 3
    skip_unchanged: bool = False


@dataclass(frozen=True)
class Budget:
    """Per-minute rate limits for one judge. ``safety`` is the usable fraction of the provider's token limit."""

    calls: int = 120
    token_limit: int = 200_000
    safety: float = 0.7
    reply_tokens: int = 1024

    def __post_init__(self) -> None:
        if self.calls < 1 or self.tokens < 1:
            raise ValueError(
                "a budget must allow at least one call and one token per minute"
            )

    @property
    def tokens(self) -> int:
        return int(self.token_limit * self.safety)
