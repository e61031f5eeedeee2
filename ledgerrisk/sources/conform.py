"""Conform an input table to its declared column names and types."""

from pyspark.sql import DataFrame

from ledgerrisk.errors import MissingInputError
from ledgerrisk.functions.sql import quoted
from ledgerrisk.schemas import RawTableSchema

# A missing amount is valid but an unparseable one is not, so failed casts must not become null.
_MONEY_COLUMNS = {"total_btc_transacted", "fee_btc"}
_INVALID_MONEY_SENTINEL = "double('-Infinity')"


def conform_to_schema(df: DataFrame, schema: RawTableSchema, origin: str) -> DataFrame:
    """Match columns by name, case-insensitively, and cast those declared in the schema.

    Raises ``MissingInputError``, naming ``origin``, if a required column is missing.
    """
    declared_types = schema.columns
    aliases = schema.aliases | (
        {"record_no": "ord"} if "ord" in schema.required else {}
    )
    input_columns = {name.lower() for name in df.columns}
    select_exprs = {}
    for source_name, dtype in df.dtypes:
        name = source_name.lower()
        if aliases.get(name, name) not in input_columns:
            name = aliases[name]
        if name in declared_types:
            select_exprs[name] = _build_cast_expr(
                quoted(source_name),
                dtype,
                declared_types[name],
                is_money=name in _MONEY_COLUMNS,
            )
        elif name.startswith(schema.anonymous) and dtype == "string":
            select_exprs[source_name] = _build_cast_expr(
                quoted(source_name), dtype, "double", is_money=False
            )
        else:
            select_exprs[source_name] = quoted(source_name)
    if missing_columns := [
        name for name in schema.required if name not in select_exprs
    ]:
        raise MissingInputError(
            f"{origin} lacks the required column(s) {', '.join(missing_columns)}"
        )
    if all(expr == quoted(name) for name, expr in select_exprs.items()):
        return df
    return df.selectExpr(
        *(f"{expr} AS {quoted(name)}" for name, expr in select_exprs.items())
    )


def _build_cast_expr(
    expr: str, source_type: str, target_type: str, is_money: bool
) -> str:
    if source_type == target_type:
        return expr
    if (source_type, target_type) == ("timestamp", "string"):
        return f"string(to_utc_timestamp({expr}, current_timezone()))"
    if target_type in ("int", "bigint") and source_type not in (
        "tinyint",
        "smallint",
        "int",
        "bigint",
    ):
        decimal_expr = f"try_cast({expr} AS DECIMAL(38, 12))"
        return f"if({decimal_expr} % 1 = 0, try_cast({decimal_expr} AS {target_type}), NULL)"
    cast_expr = f"try_cast({expr} AS {target_type})"
    return (
        f"if({expr} IS NULL, NULL, coalesce({cast_expr}, {_INVALID_MONEY_SENTINEL}))"
        if is_money
        else cast_expr
    )
