"""Reports and checks over the shop database tables: customers, staging batches,
products and orders."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeingest.functions.text import clean_text
from lakeingest.operators import clean, quality, stats
from lakeingest.session import new_run_dir
from lakeingest.sources.tables import read_table

CUSTOMERS = "loja_cliente"
CUSTOMER_BATCHES = "loja_cliente_lote"
PRODUCTS = "loja_produto"
ORDERS = "loja_pedido"

# Text columns of the customer table and the case each is normalised to.
CUSTOMER_TEXT = {"nome": None, "email": "lower", "telefone": None, "cidade": None, "uf": "upper"}

# Default schema a customer load expects (column name to Spark type).
EXPECTED_CUSTOMER_SCHEMA = {
    "cliente_id": "int",
    "nome": "string",
    "email": "string",
    "saldo": "double",
    "ativo": "boolean",
    "criado_em": "timestamp",
    "data_nascimento": "date",
}

SHOP_ZONE = "America/Sao_Paulo"


# --- product catalogue -----------------------------------------------------

def parquet_scan(spark: SparkSession, root: str) -> DataFrame:
    """Every product row with its declared Parquet types."""
    return read_table(spark, root, PRODUCTS)


def select_columns(spark: SparkSession, root: str, columns: Sequence[str] = ("nome",)) -> DataFrame:
    """Project catalogue columns; only they are read from the files."""
    return read_table(spark, root, PRODUCTS).select(*columns)


def filter_equals(spark: SparkSession, root: str, column: str = "categoria", value: str = "Laticínio") -> DataFrame:
    """Products whose column equals the literal exactly; the predicate reaches the Parquet scan."""
    return read_table(spark, root, PRODUCTS).filter(F.col(column) == F.lit(value))


def derive_column(spark: SparkSession, root: str) -> DataFrame:
    """Each product with its stock value, price times stock, as a double."""
    p = read_table(spark, root, PRODUCTS)
    return p.withColumn("Valor_Total_Estoque", F.col("preco") * F.col("estoque").cast("double"))


def group_mean(spark: SparkSession, root: str) -> DataFrame:
    """Mean price per category, categories compared exactly, NaN prices ignored."""
    return stats.group_mean(read_table(spark, root, PRODUCTS), "categoria", "preco", "Preco_Medio")


def stock_value_by_category(spark: SparkSession, root: str) -> DataFrame:
    """Product count and total stock value per exact category."""
    p = read_table(spark, root, PRODUCTS)
    ok = F.col("preco").isNotNull() & ~F.isnan("preco") & F.col("estoque").isNotNull()
    return p.groupBy("categoria").agg(
        F.count(F.lit(1)).alias("n_products"),
        F.sum(F.when(ok, F.col("preco") * F.col("estoque"))).alias("stock_value"),
    )


def describe_numeric(spark: SparkSession, root: str) -> DataFrame:
    """count, mean, std, min, quartiles and max of each numeric catalogue column."""
    return stats.describe(read_table(spark, root, PRODUCTS), ["produto_id", "preco", "estoque"])


def describe_numeric_approx(spark: SparkSession, root: str, accuracy: int = 10000) -> DataFrame:
    """The same statistics for order quantity and value, with sketch-based quartiles."""
    o = read_table(spark, root, ORDERS).select(
        F.col("quantidade").cast("double").alias("quantidade"),
        F.col("valor_total").cast("double").alias("valor_total"),
    )
    return stats.describe(o, ["quantidade", "valor_total"], approx_accuracy=accuracy)


# --- customers -------------------------------------------------------------

def profile_columns(spark: SparkSession, root: str) -> DataFrame:
    """Row count, type and non-NULL count of every customer column."""
    return stats.profile(read_table(spark, root, CUSTOMERS))


def check_nulls(spark: SparkSession, root: str) -> DataFrame:
    """NULL count of every customer column."""
    return quality.null_counts(read_table(spark, root, CUSTOMERS))


def check_unique(spark: SparkSession, root: str, keys: Sequence[str] = ("cliente_id",)) -> DataFrame:
    """Staging keys that occur in more than one row."""
    return quality.repeated_keys(read_table(spark, root, CUSTOMER_BATCHES), list(keys))


def check_rules(spark: SparkSession, root: str) -> DataFrame:
    """Rows breaking the customer and order business rules; unknown results pass."""
    customers = quality.rule_violations(
        read_table(spark, root, CUSTOMERS), CUSTOMERS, {"saldo_nonnegative": F.col("saldo") >= 0}
    )
    orders = quality.rule_violations(
        read_table(spark, root, ORDERS),
        ORDERS,
        {"quantidade_positive": F.col("quantidade") > 0, "valor_nonnegative": F.col("valor_total") >= 0},
    )
    return customers.unionByName(orders)


def check_foreign_key(spark: SparkSession, root: str) -> DataFrame:
    """Orders whose customer or product does not exist; NULL references pass."""
    orders = read_table(spark, root, ORDERS)
    bad_customer = quality.orphans(orders, read_table(spark, root, CUSTOMERS), "cliente_id", "cliente_id").select(
        F.lit("cliente").alias("fk_name"), "pedido_id", F.col("cliente_id").alias("value")
    )
    bad_product = quality.orphans(orders, read_table(spark, root, PRODUCTS), "produto_id", "produto_id").select(
        F.lit("produto").alias("fk_name"), "pedido_id", F.col("produto_id").alias("value")
    )
    return bad_customer.unionByName(bad_product)


def check_schema(spark: SparkSession, root: str, expected: Mapping[str, str] | None = None) -> DataFrame:
    """Differences between the customer table's schema and the expected one.

    Only the Parquet footer is consulted; use :func:`quality.require_schema`
    to stop a load on the first difference.
    """
    return quality.schema_report(spark, read_table(spark, root, CUSTOMERS), expected or EXPECTED_CUSTOMER_SCHEMA)


def clean_columns(spark: SparkSession, root: str) -> DataFrame:
    """Customers with padded, empty and mixed-case text normalised."""
    return clean.clean_columns(read_table(spark, root, CUSTOMERS), CUSTOMER_TEXT)


def email_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Addresses shared by several customers once padding and case are ignored."""
    c = read_table(spark, root, CUSTOMERS).select("cliente_id", clean_text(F.col("email"), "lower").alias("email"))
    return (
        c.filter(F.col("email").isNotNull())
        .groupBy("email")
        .agg(F.count(F.lit(1)).alias("n_customers"), F.array_sort(F.collect_list("cliente_id")).alias("cliente_ids"))
        .filter(F.col("n_customers") >= 2)
    )


def customer_identities(spark: SparkSession, root: str) -> DataFrame:
    """Which person each customer row belongs to, as far as shared e-mail addresses and phone numbers tell."""
    customers = read_table(spark, root, CUSTOMERS)
    digits = F.regexp_replace("telefone", "[^0-9]", "")
    phone = F.when((F.length(digits) > 11) & digits.startswith("55"), F.substr(digits, F.lit(3))).otherwise(digits)  # without the country code
    values = {"email": clean_text(F.col("email"), "lower"), "phone": F.nullif(phone, F.lit(""))}
    shared = F.array(*(F.struct(F.lit(kind).alias("kind"), value.alias("value")) for kind, value in values.items()))
    return clean.same_entity(customers.select("cliente_id", shared.alias("shared")), "cliente_id", "shared").select(
        "cliente_id", F.col("entity").alias("person_id"), F.col("n_rows").alias("n_customers")
    )


def _latest_staging(spark: SparkSession, root: str) -> DataFrame:
    return clean.latest_per_key(read_table(spark, root, CUSTOMER_BATCHES), ["cliente_id"], ["lote_em", "atualizado_em"])


def deduplicate(spark: SparkSession, root: str) -> DataFrame:
    """One staging row per customer: latest batch, then latest update."""
    lote = read_table(spark, root, CUSTOMER_BATCHES)
    return _latest_staging(spark, root).select(*lote.columns)


def upsert(spark: SparkSession, root: str) -> DataFrame:
    """Stage the customer batches, one row per customer, merge them into the customer table and read it back."""
    run = new_run_dir(spark, "upsert")
    _latest_staging(spark, root).write.parquet(f"{run}/staging")
    merged = clean.upsert(read_table(spark, root, CUSTOMERS), spark.read.parquet(f"{run}/staging"), ["cliente_id"])
    merged.write.parquet(f"{run}/customers")
    return spark.read.parquet(f"{run}/customers")


# --- orders ----------------------------------------------------------------

def normalize_utc(spark: SparkSession, root: str, source_zone: str = SHOP_ZONE) -> DataFrame:
    """Order creation times converted from the shop's wall clock to UTC."""
    o = read_table(spark, root, ORDERS).select("pedido_id", "criado_em")
    return clean.to_utc(o, "criado_em", source_zone, "criado_em_utc")


def sales_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Orders, distinct buyers, value and quantity per calendar month of creation."""
    o = read_table(spark, root, ORDERS)
    return o.groupBy(clean.month_text(F.col("criado_em")).alias("periodo")).agg(
        F.count(F.lit(1)).alias("n_orders"),
        F.count_distinct("cliente_id").alias("n_customers"),
        F.sum("valor_total").alias("valor_total_sum"),
        F.sum("quantidade").cast("bigint").alias("quantidade_sum"),
    )


def sales_by_category(spark: SparkSession, root: str) -> DataFrame:
    """Order quantity and value per normalised product category.

    Orders are first reduced to one row per product (a partial aggregate,
    safe for hot products), so the join with the catalogue sees at most one
    row per product instead of every order.
    """
    per_product = (
        read_table(spark, root, ORDERS)
        .groupBy("produto_id")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.sum("quantidade").cast("bigint").alias("q"),
            F.sum("valor_total").alias("v"),
        )
    )
    products = read_table(spark, root, PRODUCTS).select(
        "produto_id", clean_text(F.col("categoria"), "lower").alias("categoria")
    )
    joined = per_product.join(products, "produto_id", "left")
    return joined.groupBy("categoria").agg(
        F.sum("n").alias("n_orders"),
        F.sum("q").cast("bigint").alias("quantidade_sum"),
        F.sum("v").cast("decimal(22,2)").alias("valor_total_sum"),
    )


def customer_order_summary(spark: SparkSession, root: str) -> DataFrame:
    """Orders, value and first and last order time for every customer, buyers or not."""
    per_customer = (
        read_table(spark, root, ORDERS)
        .filter(F.col("cliente_id").isNotNull())
        .groupBy("cliente_id")
        .agg(
            F.count(F.lit(1)).alias("n_orders"),
            F.sum("valor_total").alias("valor_total_sum"),
            F.min("criado_em").alias("first_order"),
            F.max("criado_em").alias("last_order"),
        )
    )
    customers = read_table(spark, root, CUSTOMERS).select("cliente_id")
    return customers.join(per_customer, "cliente_id", "left").select(
        "cliente_id",
        F.coalesce(F.col("n_orders"), F.lit(0)).cast("bigint").alias("n_orders"),
        F.col("valor_total_sum").cast("decimal(22,2)").alias("valor_total_sum"),
        "first_order",
        "last_order",
    )


def order_status_funnel(spark: SparkSession, root: str) -> DataFrame:
    """Orders and value per normalised status and month, with each status's share of the month's orders.

    Statuses are trimmed and lower-cased so ``PAGO `` and ``pago`` agree.
    The share is a window over the already aggregated months, so it never
    touches order rows.
    """
    o = read_table(spark, root, ORDERS)
    per = o.groupBy(clean.month_text(F.col("criado_em")).alias("periodo"), clean_text(F.col("status"), "lower").alias("status")).agg(
        F.count(F.lit(1)).alias("n_orders"), F.sum("valor_total").alias("valor_total_sum")
    )
    month = Window.partitionBy("periodo")
    return per.withColumn("share", F.col("n_orders") / F.sum("n_orders").over(month))
