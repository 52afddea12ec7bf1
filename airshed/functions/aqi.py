"""US EPA Air Quality Index scoring as native Column expressions.

Concentrations are first quantised (PM2.5 and CO to one decimal, ozone to
three, by the exact binary value; PM10, SO2 and NO2 cut to integers).  Each
quantised value is looked up in its band set: the first band with
``lo <= c <= hi`` gives ``(i_hi - i_lo) / (hi - lo) * (c - lo) + i_lo``, rounded
half to even.  A value outside every band has no sub-index and is ignored.

Inputs must be in the units of the bands: PM in ug/m3, O3 and CO in ppm,
SO2 and NO2 in ppb.  Units are not converted.

A standard is data: for each index its :class:`Measure` s, with their bands and
rounding rules. :func:`epa_standard` gives the default one, with bands replaced
if wanted; a client's own can change the rules or add pollutants.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airshed.functions.rounding import cut_to_integer, round_exact

# US EPA AQI breakpoints, September 2018 technical assistance document.
# Each band: (concentration low, concentration high, index low, index high), inclusive.
EPA_2018_BANDS: dict[str, list[tuple[float, float, int, int]]] = {
    "PM2.5_24h": [
        (0.0, 12.0, 0, 50), (12.1, 35.4, 51, 100), (35.5, 55.4, 101, 150), (55.5, 150.4, 151, 200),
        (150.5, 250.4, 201, 300), (250.5, 350.4, 301, 400), (350.5, 500.4, 401, 500),
    ],
    "PM10_24h": [
        (0.0, 54.0, 0, 50), (55.0, 154.0, 51, 100), (155.0, 254.0, 101, 150), (255.0, 354.0, 151, 200),
        (355.0, 424.0, 201, 300), (425.0, 504.0, 301, 400), (505.0, 604.0, 401, 500),
    ],
    "O3_8h": [
        (0.000, 0.054, 0, 50), (0.055, 0.070, 51, 100), (0.071, 0.085, 101, 150), (0.086, 0.105, 151, 200),
        (0.106, 0.200, 201, 300),
    ],
    "O3_1h": [
        (0.125, 0.164, 101, 150), (0.165, 0.204, 151, 200), (0.205, 0.404, 201, 300), (0.405, 0.504, 301, 400),
        (0.505, 0.604, 401, 500),
    ],
    "CO_8h": [
        (0.0, 4.4, 0, 50), (4.5, 9.4, 51, 100), (9.5, 12.4, 101, 150), (12.5, 15.4, 151, 200),
        (15.5, 30.4, 201, 300), (30.5, 40.4, 301, 400), (40.5, 50.4, 401, 500),
    ],
    "SO2_1h": [
        (0.0, 35.0, 0, 50), (36.0, 75.0, 51, 100), (76.0, 185.0, 101, 150), (186.0, 304.0, 151, 200),
        (305.0, 604.0, 201, 300), (605.0, 804.0, 301, 400), (805.0, 1004.0, 401, 500),
    ],
    "SO2_24h": [
        (305.0, 604.0, 201, 300), (605.0, 804.0, 301, 400), (805.0, 1004.0, 401, 500),
    ],
    "NO2_1h": [
        (0.0, 53.0, 0, 50), (54.0, 100.0, 51, 100), (101.0, 360.0, 101, 150), (361.0, 649.0, 151, 200),
        (650.0, 1249.0, 201, 300), (1250.0, 1649.0, 301, 400), (1650.0, 2049.0, 401, 500),
    ],
}

# Revised PM2.5 bands (2024 revision), offered as a replacement band set.
EPA_2024_PM25_BANDS: list[tuple[float, float, int, int]] = [
    (0.0, 9.0, 0, 50), (9.1, 35.4, 51, 100), (35.5, 55.4, 101, 150), (55.5, 125.4, 151, 200),
    (125.5, 225.4, 201, 300), (225.5, 325.4, 301, 500),
]

# Daily feature column -> band set it is scored against.
FEATURE_BANDS = {
    "pm25_24h": "PM2.5_24h",
    "pm10_24h": "PM10_24h",
    "so2_24h": "SO2_24h",
    "o3_8h": "O3_8h",
    "co_8h": "CO_8h",
    "o3_1h": "O3_1h",
    "so2_1h": "SO2_1h",
    "no2_1h": "NO2_1h",
}

# The 1-hour ozone index counts only from this unrounded concentration (ppm).
O3_1H_FLOOR = 0.125
# The 24-hour SO2 index may replace the 1-hour one only from this 1-hour value (ppb).
SO2_24H_FROM = 305.0

Bands = list[tuple[float, float, int, int]]


@dataclass(frozen=True)
class Measure:
    """One way to score a pollutant: a daily feature, its rounding rule and its bands.

    The first measure of a pollutant gives its index. A later one replaces that
    where ``where`` holds and its index is larger, or, if it counts ``alone``,
    where there is none yet. ``label`` names it as the main pollutant.
    """

    label: str
    feature: str
    bands: Bands
    rounded: Callable[[Column], Column]
    where: Column | None = None
    alone: bool = True


# Index name -> its measures. Ties between equal indices go to the earlier pollutant.
Standard = dict[str, list[Measure]]


def standard_with(**replacements: Bands) -> dict[str, Bands]:
    """Default band sets with some replaced whole, e.g. ``standard_with(**{"PM2.5_24h": bands})``."""
    return EPA_2018_BANDS | replacements


def to_places(places: int) -> Callable[[Column], Column]:
    """Rounding to so many decimals by the exact binary value."""
    return lambda value: round_exact(value, places)


def cut_to_places(places: int, settle: int = 6) -> Callable[[Column], Column]:
    """Cutting toward zero to so many decimals, after rounding to ``settle`` so that 35.4 stays 35.4."""
    return lambda value: cut_to_integer(round_exact(value, settle).cast(f"decimal(38,{settle})") * 10**places) / F.lit(float(10**places))


def epa_standard(bands: dict[str, Bands] = EPA_2018_BANDS) -> Standard:
    """The EPA's six indices with these band sets."""

    def measure(feature: str, rounded: Callable[[Column], Column], **choice) -> Measure:
        label = FEATURE_BANDS[feature]
        return Measure(label, feature, bands[label], rounded, **choice)

    return {
        "o3": [measure("o3_8h", to_places(3)), measure("o3_1h", to_places(3), where=F.col("o3_1h") >= O3_1H_FLOOR)],
        "so2": [measure("so2_1h", cut_to_integer), measure("so2_24h", cut_to_integer, where=F.col("so2_1h") >= SO2_24H_FROM, alone=False)],
        "pm25": [measure("pm25_24h", to_places(1))],
        "pm10": [measure("pm10_24h", cut_to_integer)],
        "co": [measure("co_8h", to_places(1))],
        "no2": [measure("no2_1h", cut_to_integer)],
    }


def band_index(c: Column, bands: Bands) -> Column:
    """Sub-index (double, unrounded) from the first band holding ``c``; null outside all."""
    expr = None
    for lo, hi, ilo, ihi in bands:
        slope = float(ihi - ilo) / (hi - lo)
        value = F.lit(slope) * (c - F.lit(float(lo))) + F.lit(float(ilo))
        cond = (c >= F.lit(float(lo))) & (c <= F.lit(float(hi)))
        expr = F.when(cond, value) if expr is None else expr.when(cond, value)
    return expr if expr is not None else F.lit(None).cast("double")


def sub_indices(df: DataFrame, standard: Standard | None = None) -> DataFrame:
    """Add an index column ``<name>_aqi`` per pollutant of the standard, and ``_band_<name>``, the label of the measure that gave it.

    Steps are separate selects: rounded values, band lookups, then the choice
    between measures, which keeps generated code small.
    """
    standard = standard or epa_standard()
    measures = [(f"{name}_{i}", m) for name, found in standard.items() for i, m in enumerate(found)]
    out = df.withColumns({f"_q_{k}": m.rounded(F.col(m.feature)) for k, m in measures})
    out = out.withColumns({f"_i_{k}": F.rint(band_index(F.col(f"_q_{k}"), m.bands)).try_cast("int") for k, m in measures})
    chosen = {}
    for name, found in standard.items():
        index, label = F.col(f"_i_{name}_0"), F.when(F.col(f"_i_{name}_0").isNotNull(), F.lit(found[0].label))
        for i, m in enumerate(found[1:], 1):
            other = F.col(f"_i_{name}_{i}")
            better = other > index
            use = F.coalesce((index.isNull() | better) if m.alone else better, F.lit(False)) & other.isNotNull()
            use = use if m.where is None else use & F.coalesce(m.where, F.lit(False))
            index, label = F.when(use, other).otherwise(index), F.when(use, F.lit(m.label)).otherwise(label)
        chosen |= {f"{name}_aqi": index, f"_band_{name}": label}
    return out.withColumns(chosen).drop(*[f"_{c}_{k}" for c in "qi" for k, _ in measures])


def overall_aqi(df: DataFrame, standard: Standard | None = None) -> DataFrame:
    """Add ``aqi`` (largest sub-index) and ``main_pollutant`` (the label of its measure)."""
    names = list(standard or epa_standard())
    candidates = F.array(
        *[F.struct(F.col(f"{p}_aqi").alias("aqi"), F.lit(-i).alias("prio"), F.col(f"_band_{p}").alias("name")) for i, p in enumerate(names)]
    )
    best = F.array_max(F.filter(candidates, lambda s: s["aqi"].isNotNull()))
    return (
        df.withColumn("_best", best)
        .withColumn("aqi", F.col("_best.aqi"))
        .withColumn("main_pollutant", F.col("_best.name"))
        .drop("_best", *[f"_band_{p}" for p in names])
    )


def score_features(df: DataFrame, standard: Standard | None = None) -> DataFrame:
    """Sub-indices, overall AQI and main pollutant for a table of daily features."""
    return overall_aqi(sub_indices(df, standard), standard)
