"""Features shared by several models."""

import math

from pyspark.sql import Column
from pyspark.sql.functions import cos, sin


def daily_fourier_features(hour: Column, harmonics: int = 4) -> list[Column]:
    """Encode the hour of day as sine and cosine terms, so a linear model can fit the lunch and dinner peaks."""
    angles = [
        hour * (2 * math.pi * harmonic / 24) for harmonic in range(1, harmonics + 1)
    ]
    return [trig_fn(angle) for angle in angles for trig_fn in (sin, cos)]
