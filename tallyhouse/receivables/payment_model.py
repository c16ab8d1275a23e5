"""Model the share of a patient's invoice that gets paid.

The model is additive: a global mean, plus one effect per amount band, product, claim status and payer. Each
term is fitted on the residuals of the previous terms, and effects with fewer observations are shrunk more
strongly towards 0. Fitting uses only aggregations, so it scales like a reporting query, and the stored model
is a table that an accountant can read. Sums use decimal types to keep the fit deterministic.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.functions.expressions import (
    first_matching_label,
    literal,
    named_columns,
)
from tallyhouse.functions.numbers import clamp, ratio, total
from tallyhouse.laboratory.cash import (
    MONEY_IN,
    compute_invoice_cash,
    exclude_voided_payments,
    with_lagged_totals,
)
from tallyhouse.operators.joins import lookup
from tallyhouse.operators.stacking import union_by_name
from tallyhouse.plans.store import Store
from tallyhouse.receivables.pricing import EXPECTED_SHARE
from tallyhouse.sources.folders import truncate_lineage
from tallyhouse.sources.tables import read_tables

PAYMENT_WINDOW_DAYS = 120

# Model terms in fitting order, each mapped to the SQL expression for an invoice's categorical level.
TERMS = {
    "amount_band": "floor(2 * log2(item_amount))",
    "product": "product",
    "claim_status": "claim_status",
    "payer": "payer_id",
}
# The invoice count at which a level's effect is shrunk by half.
SHRINKAGE = {"amount_band": 10, "product": 10, "claim_status": 200, "payer": 500}

_EXACT_DECIMAL_TYPE = "decimal(18, 12)"


def build_invoice_outcomes(
    orders: DataFrame, payments: DataFrame, test_from: date, open_from: date
) -> DataFrame:
    """Return insured patients' invoices with features, ``data_split`` and ``actual_share`` in the payment window."""
    feature_columns = ["order_id", "item_amount", "product", "claim_status", "payer_id"]
    invoices = orders.filter("bill_type = 'in' AND item_amount > 0").dropna(
        subset=["invoice_id", "invoiced_at"]
    )
    split_expr = first_matching_label(
        {
            "train": f"date(invoiced_at) < {literal(test_from)}",
            "test": f"date(invoiced_at) < {literal(open_from)}",
        },
        otherwise="open",
    )
    invoices_with_cash = with_lagged_totals(
        invoices.selectExpr("*", f"{split_expr} AS data_split"),
        compute_invoice_cash(exclude_voided_payments(payments, MONEY_IN)),
        paid=total("cash", where=f"lag <= {PAYMENT_WINDOW_DAYS}"),
    )
    paid_share = clamp(ratio("paid", "item_amount"), 0, 1)
    return invoices_with_cash.select(
        *feature_columns,
        "data_split",
        *named_columns(actual_share=f"if(data_split = 'open', NULL, {paid_share})"),
    )


def fit_model(train_df: DataFrame) -> DataFrame:
    """Fit the model and return it as rows of ``term``, ``level``, ``effect`` and ``invoices`` (the sample size)."""
    level_exprs = {term: _level_expr(expression) for term, expression in TERMS.items()}
    group_totals = truncate_lineage(
        train_df.groupBy(*named_columns(**level_exprs)).agg(
            *named_columns(
                invoices="count(*)",
                paid=f"sum(cast(actual_share AS {_EXACT_DECIMAL_TYPE}))",
            )
        )
    )
    model = group_totals.agg(
        *named_columns(
            term="'mean'",
            level="''",
            effect=f"coalesce({ratio('sum(paid)', 'sum(invoices)')}, 0)",
            invoices=total("invoices"),
        )
    )
    fitted_terms: dict[str, str] = {}
    for term in TERMS:
        residual_sum = "sum(paid) - sum(cast(invoices * estimate AS decimal(28, 12)))"
        effects = (
            _with_estimate(group_totals, model, fitted_terms)
            .groupBy(*named_columns(term=literal(term), level=term))
            .agg(
                *named_columns(
                    effect=ratio(residual_sum, f"sum(invoices) + {SHRINKAGE[term]}"),
                    invoices="sum(invoices)",
                )
            )
        )
        model = truncate_lineage(union_by_name([model, effects]))
        fitted_terms[term] = term
    return model


def score(invoices: DataFrame, model: DataFrame) -> DataFrame:
    """Add ``predicted_share``. Levels not seen in training have no effect."""
    estimates = _with_estimate(
        invoices,
        model,
        {term: _level_expr(expression) for term, expression in TERMS.items()},
    )
    return estimates.select(
        *invoices.columns, *named_columns(predicted_share=clamp("estimate", 0, 1))
    )


def evaluate_model(predictions: DataFrame, model: DataFrame) -> DataFrame:
    """Compute mean squared error per split for the model and two baselines: the training mean and fixed haircuts."""
    prediction_exprs = {
        "model_mse": "predicted_share",
        "mean_mse": "estimate",
        "fixed_haircut_mse": EXPECTED_SHARE,
    }
    mse_exprs = {
        name: f"avg(pow(actual_share - {prediction}, 2))"
        for name, prediction in prediction_exprs.items()
    }
    labeled = _with_estimate(predictions.filter("actual_share IS NOT NULL"), model, {})
    return labeled.groupBy("data_split").agg(
        *named_columns(invoices="count(*)", **mse_exprs)
    )


def patient_payment_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    test_from: date = date(2018, 7, 1),
    open_from: date = date(2018, 12, 16),
    refit: bool = True,
) -> DataFrame:
    """Predict the share of every patient invoice that will be paid, in place of fixed collection haircuts.

    Invoices before ``test_from`` form the training set, and the rest before ``open_from`` form the test set. Later
    invoices are too recent to have an outcome. The model, predictions and error metrics are stored as tables. If
    ``refit`` is false, invoices are scored with the model stored by a previous run.
    """
    store = Store(spark, output_dir)
    orders, payments = read_tables(spark, data_dir, "lab_orders", "payments")
    invoices = store.write(
        "patient_invoice_outcomes",
        build_invoice_outcomes(orders, payments, test_from, open_from),
    )
    if refit:
        store.write(
            "patient_payment_model", fit_model(invoices.filter("data_split = 'train'"))
        )
    model = store.read("patient_payment_model")
    predictions = store.write("patient_payment_predictions", score(invoices, model))
    store.write("patient_payment_model_errors", evaluate_model(predictions, model))
    return predictions.select(
        "order_id", "data_split", "actual_share", "predicted_share"
    )


def _level_expr(expression: str) -> str:
    """Return SQL that casts a level to a string. Nulls form their own level, the empty string."""
    return f"coalesce(string({expression}), '')"


def _with_estimate(
    df: DataFrame, model: DataFrame, level_exprs: dict[str, str]
) -> DataFrame:
    """Add ``estimate``: the model's mean plus the effects of the given terms."""
    input_columns = df.columns
    df = df.withColumn(
        "estimate", model.filter("term = 'mean'").select("effect").scalar()
    )
    for term, level_expr in level_exprs.items():
        effects = model.filter(f"term = {literal(term)}").select("level", "effect")
        df = lookup(df.selectExpr("*", f"{level_expr} AS level"), effects, ["level"])
        df = df.selectExpr(*input_columns, "estimate + coalesce(effect, 0) AS estimate")
    return df
