"""Seeds that depend only on a base seed and a region name."""

from __future__ import annotations

import hashlib

import numpy as np


def region_seed(seed: int, region: str) -> np.random.SeedSequence:
    """A NumPy seed sequence from ``seed`` and the region's UTF-8 bytes."""
    digest = hashlib.blake2b(str(region).encode("utf-8"), digest_size=8).digest()
    return np.random.SeedSequence([int(seed) & 0xFFFFFFFF, int.from_bytes(digest, "little")])
