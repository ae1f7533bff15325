"""Models are no use unless they beat the simplest guess on rows that they have not seen."""

import numpy as np
from tabwright.plans import  series_models


def test_order_search_reaches_a_tenth_of_the_length():
    rng = np.random.default_rng(11)
    steps = rng.normal(size=160)
    for t in range(6, 160):  # a made-up series whose steps repeat with a lag of six
        steps[t] += 0.85 * steps[t - 6]
    _, p, q = series_models.best_order(np.cumsum(steps))
    assert p == 6 and q <= 16
    assert series_models.best_order(np.full(40, 3.0)) is None
