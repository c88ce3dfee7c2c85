"""Reconcile order amounts between the shop database and the payment collection."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, isnotnull, when

from millrace.functions.numbers import sum_money
from millrace.operators.duplicates import get_latest_records
from millrace.plans.extracts.incremental import parse_payments
from millrace.plans.tables import current_orders, read_order_lines, read_payloads


def order_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the orders whose amount differs from the sum of their lines or completed payments.

    Lines and payments that reference an unknown order are also reported. An order that has not
    been paid yet does not count as a discrepancy.
    """
    orders = current_orders(spark, data_dir, "total_amount")
    order_lines = read_order_lines(spark, data_dir, "order_id", "total_price")
    payment_columns = ["doc_id", "payload_id", "order_id", "amount", "status"]
    versions = parse_payments(read_payloads(spark, data_dir, "payments")).select(
        payment_columns
    )
    is_completed_order_payment = (col("status") == "completed") & isnotnull("order_id")
    payments = get_latest_records(versions, "doc_id", "payload_id").filter(
        is_completed_order_payment
    )

    def sum_by_order(df: DataFrame, amount_column: str, alias: str) -> DataFrame:
        return df.groupBy("order_id").agg(sum_money(amount_column).alias(alias))

    return (
        orders.join(
            sum_by_order(order_lines, "total_price", "lines_amount"), "order_id", "full"
        )
        .join(sum_by_order(payments, "amount", "paid_amount"), "order_id", "full")
        .withColumn("findings", _list_discrepancies())
        .filter(col("findings") != "")
    )


def _list_discrepancies() -> Column:
    order_amount = col("total_amount")
    lines_amount = col("lines_amount")
    paid_amount = col("paid_amount")
    discrepancies = {
        "unknown_order": order_amount.isNull(),
        "no_lines": lines_amount.isNull(),
        "lines_differ": lines_amount != order_amount,
        "underpaid": paid_amount < order_amount,
        "overpaid": paid_amount > order_amount,
    }
    return concat_ws(
        ",", *[when(condition, name) for name, condition in discrepancies.items()]
    )
