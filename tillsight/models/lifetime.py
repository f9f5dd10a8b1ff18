"""Probabilistic customer lifetime value.

Purchases follow the modified beta-geometric / negative binomial (MBG/NBD) model (Batislam, Denizel and Filiztekin,
2007, after Fader, Hardie and Lee, 2005): each customer buys at their own constant rate and may churn permanently after
any purchase, including the first. Spend per purchase follows the gamma-gamma model (Fader and Hardie, 2013).
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    cosh,
    count,
    exp,
    explode,
    expm1,
    greatest,
    least,
    lit,
    log,
    log1p,
    sequence,
    sinh,
    sqrt,
)

from tillsight.models.likelihood import log_gamma, maximise_likelihood
from tillsight.operators.skew import HotKeys, skew_join
from tillsight.session import checkpointed, run_concurrently, materialize_with_stats

DAYS_PER_YEAR = 365.25

# Number of quadrature nodes on each side of the mode, and their spacing before the sinh transform widens the tails.
NODES, NODE_STEP = 32, 0.25

# Sufficient statistics for each submodel; customers with identical values are fitted as one weighted row.
TIMING_COLUMNS = ["repeats", "active_days", "tenure_days"]
SPEND_COLUMNS = ["repeats", "mean_spend"]


@dataclass(frozen=True)
class LifetimeModel:
    """Fitted model parameters, named as in the papers.

    Daily purchase rates are Gamma(r, alpha) and dropout probabilities are Beta(a, b). Spend per purchase is
    Gamma(p, nu), where nu is Gamma(q, gamma) across customers. The methods build expressions over these customer
    history columns: ``repeats`` (purchase days after the first), ``active_days`` (first to last purchase),
    ``tenure_days`` (first purchase to the end of the data) and ``mean_spend``.
    """

    r: float = 1.0
    alpha: float = 1.0
    a: float = 1.0
    b: float = 1.0
    p: float = 1.0
    q: float = 2.0
    gamma: float = 1.0

    @classmethod
    def fit(cls, histories: DataFrame) -> "LifetimeModel":
        typical_interval, typical_spend = histories.agg(
            (F.sum("active_days") + 1) / (F.sum("repeats") + 1),
            exp(avg(log("mean_spend"))),
        ).first()
        if typical_spend is None:
            return cls()

        def fit_submodel(
            columns: list[str], log_likelihood: Column, **initial_params: float
        ) -> dict[str, float]:
            weighted_df = checkpointed(
                histories.groupBy(columns).agg(count("*").alias("weight"))
            )
            return maximise_likelihood(weighted_df, log_likelihood, initial_params)

        timing_params, spend_params = run_concurrently(
            histories.sparkSession,
            lambda: fit_submodel(
                TIMING_COLUMNS,
                _timing_log_likelihood(),
                r=1,
                alpha=typical_interval,
                a=1,
                b=2,
            ),
            lambda: fit_submodel(
                SPEND_COLUMNS,
                _spend_log_likelihood(),
                p=1,
                q_above_one=1,
                gamma=2 * typical_spend,
            ),
        )
        return cls(
            **timing_params,
            p=spend_params["p"],
            q=1 + spend_params["q_above_one"],
            gamma=spend_params["gamma"],
        )

    def active_probability(self) -> Column:
        """Return the probability that the customer has not churned."""
        return 1 / (
            1 + exp(_churn_log_odds(*map(lit, (self.r, self.alpha, self.a, self.b))))
        )

    def spend_per_purchase(self) -> Column:
        """Return the expected spend per future purchase: the customer's mean, shrunk towards the population mean."""
        purchases = col("repeats") + 1
        return (
            self.p
            * (self.gamma + purchases * col("mean_spend"))
            / (self.p * purchases + self.q - 1)
        )

    def with_outlook(
        self, histories: DataFrame, years: int, yearly_discount: float = 0.0
    ) -> DataFrame:
        """Add ``active_probability``, ``expected_purchases``, ``expected_spend`` and ``future_value``.

        The future value covers the next ``years`` years and uses mid-year discounting.
        """
        join_keys = ["repeats", "tenure_days"]
        forecasts = materialize_with_stats(
            self._purchases_if_active(histories.select(join_keys).distinct(), years)
        )
        p_active = self.active_probability()
        spend = self.spend_per_purchase()
        cumulative = col("purchases_until")
        discounted_purchases = sum(
            (cumulative[year + 1] - cumulative[year])
            / (1 + yearly_discount) ** (year + 0.5)
            for year in range(years)
        )
        return skew_join(
            histories, forecasts, join_keys, left_hot=HotKeys(histories, *join_keys)
        ).select(
            *histories.columns,
            p_active.alias("active_probability"),
            (p_active * cumulative[years]).alias("expected_purchases"),
            spend.alias("expected_spend"),
            (p_active * discounted_purchases * spend).alias("future_value"),
        )

    def _purchases_if_active(self, histories: DataFrame, years: int) -> DataFrame:
        """Add ``purchases_until``: an active customer's expected cumulative purchases after 0, 1, ... ``years`` years.

        The expectation has a closed form for a given dropout probability. It is integrated numerically over that
        probability's posterior, which, unlike the papers' hypergeometric series, is stable for any parameters.
        """
        x = col("repeats")
        node = col("node") * NODE_STEP
        posterior_b = self.b + x + 1
        scale = least(sqrt(1 / self.a + 1 / posterior_b), lit(1.0))
        shift = scale * sinh(node)
        log_odds = log(self.a / posterior_b) + shift
        # Each node's weight is the posterior density relative to its mode, times the Jacobian of the sinh transform.
        log_density = self.a * shift - (self.a + posterior_b) * (
            _log1p_exp(log_odds) - log1p(self.a / posterior_b)
        )
        nodes = histories.withColumn(
            "node", explode(sequence(lit(-NODES), lit(NODES)))
        ).withColumns(
            {
                "weight": exp(log_density) * cosh(node),
                "dropout": greatest(exp(-_log1p_exp(-log_odds)), lit(1e-100)),
            }
        )

        def expected_purchases(days: float) -> Column:
            exposure = col("dropout") * days / (self.alpha + col("tenure_days"))
            purchases = -expm1(-(self.r + x) * log1p(exposure)) / col("dropout")
            return F.sum(purchases * col("weight")) / F.sum("weight")

        cumulative = array(
            lit(0.0),
            *(expected_purchases(year * DAYS_PER_YEAR) for year in range(1, years + 1)),
        )
        return nodes.groupBy(histories.columns).agg(cumulative.alias("purchases_until"))


def _log1p_exp(x: Column) -> Column:
    """Compute ln(1 + e^x) without overflow."""
    return greatest(x, lit(0.0)) + log1p(exp(-F.abs(x)))


def _churn_log_odds(r: Column, alpha: Column, a: Column, b: Column) -> Column:
    x = col("repeats")
    return log(a / (b + x)) + (r + x) * log(
        (alpha + col("tenure_days")) / (alpha + col("active_days"))
    )


def _timing_log_likelihood() -> Column:
    r, alpha, a, b, x = map(col, ("r", "alpha", "a", "b", "repeats"))
    rate_term = (
        log_gamma(r + x)
        - log_gamma(r)
        + r * log(alpha)
        - (r + x) * log(alpha + col("tenure_days"))
    )
    survival_term = (
        log_gamma(a + b)
        + log_gamma(b + x + 1)
        - log_gamma(b)
        - log_gamma(a + b + x + 1)
    )
    return rate_term + survival_term + _log1p_exp(_churn_log_odds(r, alpha, a, b))


def _spend_log_likelihood() -> Column:
    # Fitting q - 1 instead of q keeps the mean spend finite.
    q = col("q_above_one") + 1
    gamma = col("gamma")
    purchases = col("repeats") + 1
    shape = col("p") * purchases
    total_spend = col("mean_spend") * purchases
    return (
        log_gamma(shape + q)
        - log_gamma(shape)
        - log_gamma(q)
        - q * log1p(total_spend / gamma)
        - shape * log1p(gamma / total_spend)
    )
