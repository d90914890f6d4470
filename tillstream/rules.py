"""Default business rules. Every operator and job accepts them as parameters."""

from dataclasses import dataclass

# A user is reported as inactive after having no activity for longer than this timeout.
INACTIVITY_TIMEOUT_MS = 30_000

# Interval at which a live job commits its output, state and source offsets.
CHECKPOINT_INTERVAL_MS = 10_000

# Text logs roll over to a new file at this size or age.
MAX_FILE_BYTES = 64 * 1024 * 1024
MAX_FILE_AGE_MS = 10_000

# Bounds that guard against overflow. An exact total can hold 1,000 amounts of this size, and Spark timestamps can
# represent this many milliseconds (about 140,000 years) before or after the epoch.
VALUE_LIMITS = {"amount": 10**18, "event_time": 2**52}


@dataclass(frozen=True)
class WindowRule:
    """Event-time window size, watermark delay and allowed lateness.

    Windows are epoch-aligned tumbling windows of ``size_ms``. The watermark lags the maximum observed event time by
    ``delay_ms``. A window *closes* when the watermark reaches its end and *expires* ``allowed_ms`` later; in
    between, late transactions still correct its count.
    """

    size_ms: int = 10_000
    delay_ms: int = 5_000
    allowed_ms: int = 5_000

    def __post_init__(self) -> None:
        if self.size_ms <= 0 or self.delay_ms < 0 or self.allowed_ms < 0:
            raise ValueError(
                f"the size must be positive and the waiting times not negative: {self}"
            )


DEFAULT_WINDOWS = WindowRule()
