"""The shape of a reading and the constants that define features and labels."""

from __future__ import annotations

from dataclasses import dataclass, field

# The sixteen sensor channels, in feature order.
CHANNELS: tuple[str, ...] = tuple(f"r{i}" for i in range(1, 17))
# The measured gas concentration the models forecast.
TARGET = "ethylene"
# Columns summarised per bucket: the channels, then the target.
STAT_INPUTS: tuple[str, ...] = CHANNELS + (TARGET,)
# Sample variances, then means, named v<column> and a<column>.
VAR_COLUMNS: tuple[str, ...] = tuple("v" + c for c in STAT_INPUTS)
MEAN_COLUMNS: tuple[str, ...] = tuple("a" + c for c in STAT_INPUTS)
STAT_COLUMNS: tuple[str, ...] = VAR_COLUMNS + MEAN_COLUMNS
# The 50 model features: raw channels, variances, means.
FEATURES: tuple[str, ...] = CHANNELS + VAR_COLUMNS + MEAN_COLUMNS
# A reading as it travels on the wire and in history: time, target, channels.
READING_COLUMNS: tuple[str, ...] = ("ts", TARGET) + CHANNELS

# Wall-clock origin of relative time: 2026-03-02 06:00:00 UTC, in epoch ms.
ORIGIN_MS = 1772431200000


@dataclass(frozen=True)
class SensorSpec:
    """Parameters of the forecasting problem.

    ``horizon`` is how far ahead the label lies, ``width`` the statistics
    bucket, both in seconds of relative time. Times are compared as whole
    ticks of ``1/resolution`` seconds so that ``5.01 - 5`` matches ``0.01``.
    """

    time_col: str = "ts"
    target: str = TARGET
    channels: tuple[str, ...] = CHANNELS
    keys: tuple[str, ...] = ("sensor",)
    horizon: float = 5.0
    width: float = 5.0
    threshold: float = 0.01
    resolution: float = 1e6
    origin_ms: int = ORIGIN_MS
    tags: tuple[tuple[str, str], ...] = field(default=())

    @property
    def stat_inputs(self) -> tuple[str, ...]:
        return tuple(self.channels) + (self.target,)

    @property
    def var_columns(self) -> tuple[str, ...]:
        return tuple("v" + c for c in self.stat_inputs)

    @property
    def mean_columns(self) -> tuple[str, ...]:
        return tuple("a" + c for c in self.stat_inputs)

    @property
    def stat_columns(self) -> tuple[str, ...]:
        return self.var_columns + self.mean_columns

    @property
    def features(self) -> tuple[str, ...]:
        return tuple(self.channels) + self.var_columns + self.mean_columns

    @property
    def reading_columns(self) -> tuple[str, ...]:
        return (self.time_col, self.target) + tuple(self.channels)

    @property
    def horizon_ticks(self) -> int:
        return int(round(self.horizon * self.resolution))


DEFAULT_SPEC = SensorSpec()
