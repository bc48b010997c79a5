"""Keep NumPy's BLAS to one thread inside Python workers.

Spark already runs one task per core; a multi-threaded BLAS inside every
task would oversubscribe the cores many times over and slow the small
matrix products of per-region models.
"""

from __future__ import annotations

import ctypes

_DONE = False
_SYMBOLS = ("openblas_set_num_threads", "scipy_openblas_set_num_threads64_",
            "scipy_openblas_set_num_threads", "openblas_set_num_threads64_")


def single_threaded_blas() -> None:
    global _DONE
    if _DONE:
        return
    _DONE = True
    import numpy as np
    np.zeros(1)  # the BLAS library is loaded with NumPy
    try:
        with open("/proc/self/maps") as maps:
            paths = {line.split()[-1] for line in maps if "blas" in line.lower() and "/" in line}
    except OSError:
        return
    for path in paths:
        try:
            lib = ctypes.CDLL(path)
        except OSError:
            continue
        for name in _SYMBOLS:
            fn = getattr(lib, name, None)
            if fn is not None:
                fn(1)
