"""Per-series ARIMA and seasonal ARIMA, with order selection by AIC.

Any number of orders can be evaluated in two passes over the training data:

1. Compute summary statistics of the lagged prices, from which all coefficients are estimated (`estimation`).
2. Run each stable candidate over the prices to get its residuals, whose variance determines its AIC
   (`fitting`).

Every invertible fit is a candidate. Each chunk of a long series starts its recursion on overlapping warm-up rows.
The fitted roots determine how many are needed for the initial state to decay, so results for the chunk's own rows
are exact up to rounding error.
"""
