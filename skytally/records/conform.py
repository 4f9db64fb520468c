"""Conform export rows to a target schema, handling schema drift in field names, case and types.

Fields match columns by name, case-insensitively. Extra fields are dropped and missing fields become null. A row is
rejected, without affecting other rows, if a value is invalid for its column, a required column is null or two fields
match one column. Every ``conform_*`` function returns *validated rows*, as described by ``build_validated_schema``.

Each record is first encoded as an array of *cells*, one per column. A cell is the value's text prefixed with a type
tag: ``s`` for a JSON string, ``t`` for a file's string column, ``n`` for a number and ``o`` for anything else. The
conversion rules are a single expression over that array, regardless of the column count. They are written as SQL
because building them through the Column API is slow.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, map_values
from pyspark.sql.types import NumericType, StructField, StructType, TimestampType

from skytally import schemas
from skytally.functions.columns import quote_name, quote_text
from skytally.functions.json_text import parse_fields_as_map
from skytally.functions.numbers import DECIMAL_PATTERN, WHOLE_NUMBER_PATTERN
from skytally.functions.times import ISO_TIME_PATTERN, MILLISECOND_TIME_PATTERN
from skytally.functions.type_families import family_of
from skytally.operators.frames import with_column_evaluated_once

REJECTED_ROWS = schemas.schema(
    schemas.FILE_ROW, record_json=schemas.STRING, reject_reason=schemas.STRING
)

# Fast path: for each column type, the values that are valid regardless of their original JSON type. Most records
# contain only these, so one regex match over their joined values lets them skip the second parse and conversion rules.
_SEPARATOR, _ABSENT = "\x01", "\x02"
_PLAIN_VALUE_PATTERNS = {
    "string": r"(?!(?:true|false|-?\d[\d.eE+-]*+)\x01|[\[{])[^\x01]*+",
    "double": r"-?\d{1,18}+(?:\.\d++)?",
    "bigint": r"-?\d++",
    "int": r"-?\d++",
    "timestamp_ntz": r"(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\.\d{3}",
    "date": r"(?!0000)\d{4}-\d\d-\d\d",
    "boolean": "true|false",
    "json": r"\{[^\x01]*+",
}
# Prefixes of a JSON string whose contents could be mistaken for an object.
_EMBEDDED_OBJECT_MARKERS = '"{', r'"\u007'

_JSON_STRING_PATTERN = r'"((?:[^"\\]++|\\.)*+)"'
_NEXT_NUMBER_PATTERN = r'\G((?:[^"\d-]++|"(?:[^"\\]++|\\.)*+")*+)([\d.eE+-]++)'


def build_validated_schema(target: StructType) -> StructType:
    """Build the output schema: source file, row number, JSON and ``reject_reason`` if rejected, then target columns."""
    return schemas.schema(REJECTED_ROWS, target)


def get_accepted_rows(validated_df: DataFrame) -> DataFrame:
    return validated_df.filter(col("reject_reason").isNull()).drop(
        "record_json", "reject_reason"
    )


def rejected(validated_df: DataFrame) -> DataFrame:
    return validated_df.filter(col("reject_reason").isNotNull()).select(
        *REJECTED_ROWS.names
    )


def conform_json(df: DataFrame, target: StructType = schemas.FACT_COLUMNS) -> DataFrame:
    """Conform and validate export rows that each hold one JSON object in ``record_json``.

    Parsing values as strings is fast, but loses their JSON types and rounds decimals to doubles. Records that
    could be affected are parsed a second time, with their strings tagged and their numbers quoted.
    """
    target_keys = _array_sql([name.lower() for name in target.names])
    record_error = f"""CASE
        WHEN _keys IS NULL THEN 'record is no JSON object'
        WHEN _keys <> {target_keys} AND size(array_distinct(_keys)) < size(_keys)
            AND size(array_intersect(_keys, {target_keys})) < size(filter(_keys, key -> array_contains({target_keys}, key)))
            THEN 'two keys match one column'
    END"""

    def align_to_target(values: str) -> str:
        by_name = f"transform({target_keys}, name -> get({values}, int(array_position(_keys, name)) - 1))"
        return f"IF(_keys = {target_keys}, {values}, {by_name})"

    tagged_json = f"""regexp_replace(regexp_replace(record_json, {quote_text(_JSON_STRING_PATTERN)}, '"s$1"'),
        {quote_text(_NEXT_NUMBER_PATTERN)}, '$1"n$2"')"""
    cells = f"""zip_with(map_values(from_json({tagged_json}, 'map<string, string>')), _values,
        (cell, text) -> IF(left(cell, 1) IN ('s', 'n'), cell, 'o' || text))"""
    plain_pattern = (
        "^"
        + "".join(
            rf"(?:\x02|{_PLAIN_VALUE_PATTERNS[_get_type_name(field)]})\x01"
            for field in target
        )
        + r"\z"
    )
    use_fast_path = f"""{_rlike_sql(f"(array_join(_texts, '{_SEPARATOR}', '{_ABSENT}') || '{_SEPARATOR}')", plain_pattern)}
        AND {" AND ".join(f"NOT contains(record_json, {quote_text(marker)})" for marker in _EMBEDDED_OBJECT_MARKERS)}"""
    castable_values = f"transform(array({cells}), cells -> {_castable_text_sql(align_to_target('cells'), target)})[0]"
    record = f"struct({record_error} AS fault, _texts AS given, IF(_keys IS NULL OR {use_fast_path}, _texts, {castable_values}) AS fitted)"

    fields_df = with_column_evaluated_once(
        df, "_fields", parse_fields_as_map("record_json")
    )
    keys = F.expr(
        f"IF(map_keys(_fields) = {target_keys}, {target_keys}, transform(map_keys(_fields), key -> lower(key)))"
    )
    parsed_df = fields_df.withColumns({"_keys": keys, "_values": map_values("_fields")})
    parsed_df = parsed_df.withColumn("_texts", F.expr(align_to_target("_values")))
    return _validate_records(
        with_column_evaluated_once(parsed_df, "_record", F.expr(record)), target
    )


def columns_to_cells(
    df: DataFrame, lineage_columns: list[Column], target: StructType
) -> DataFrame:
    """Encode typed columns of any schema as input for ``conform_cells``. Null cells represent missing fields.

    ``lineage_columns`` provides each row's file version and ``row_no``.
    """
    cells_by_column = {name.lower(): [] for name in target.names}
    for field in df.schema:
        cells_by_column.get(field.name.lower(), []).append(_cell(field))
    cells = ", ".join(
        f"coalesce({', '.join([*matches, 'string(NULL)'])})"
        for matches in cells_by_column.values()
    )
    collision_checks = [
        f"size(array_compact(array({', '.join(matches)}))) > 1"
        for matches in cells_by_column.values()
        if matches[1:]
    ]
    return df.select(
        *lineage_columns,
        F.expr(
            f"to_json(struct({', '.join(map(quote_name, df.columns))})) AS record_json"
        ),
        F.expr(
            f"IF({' OR '.join(['false', *collision_checks])}, 'two keys match one column', NULL) AS fault"
        ),
        F.expr(f"array({cells}) AS cells"),
    )


def conform_cells(df: DataFrame, target: StructType) -> DataFrame:
    """Conform and validate the output of ``columns_to_cells`` using the same rules as for JSON records."""
    record = F.expr(
        f"struct(fault, cells AS given, {_castable_text_sql('cells', target)} AS fitted)"
    )
    return _validate_records(with_column_evaluated_once(df, "_record", record), target)


def conform_exported(
    df: DataFrame, lineage_columns: list[Column], target: StructType
) -> DataFrame:
    """Conform and validate rows in the export format. Columns already of the target type pass through unchanged."""
    source_fields = {field.name: field for field in df.schema}
    value_exprs, raw_exprs = [], {}
    for field in target:
        source = source_fields.get(field.name.lower())
        if source is None:
            value_exprs.append(f"CAST(NULL AS {field.dataType.simpleString()})")
        elif source.dataType == field.dataType:
            value_exprs.append(source.name)
        elif (source.dataType, field.dataType) == (schemas.STRING, schemas.TIME):
            raw_exprs[field.name] = source.name
            value_exprs.append(
                f"IF({_rlike_sql(source.name, MILLISECOND_TIME_PATTERN)}, {_cast_sql(source.name, field)}, NULL)"
            )
        else:
            raw_exprs[field.name] = source.name
            value_exprs.append(
                _cast_sql(
                    f"{_castable_text_sql(f'array({_cell(source)})', StructType([field]))}[0]",
                    field,
                )
            )
    source_df = df.select(*lineage_columns, *source_fields)
    return _validate_rows(
        source_df,
        target,
        value_exprs,
        raw_exprs,
        "string(NULL)",
        f"to_json(struct({', '.join(source_fields)}))",
    )


def _array_sql(values: list[str]) -> str:
    return f"array({', '.join(map(quote_text, values))})"


def _rlike_sql(expr: str, pattern: str) -> str:
    return f"{expr} RLIKE {quote_text(pattern)}"


def _get_type_name(field: StructField) -> str:
    type_name = field.dataType.simpleString()
    if type_name == "variant" or field.metadata.get(schemas.JSON_METADATA_KEY):
        return "json"
    if type_name not in _PLAIN_VALUE_PATTERNS:
        raise ValueError(f"Cannot load the column {field.name} of type {type_name}.")
    return type_name


def _cell(field: StructField) -> str:
    """Build SQL that encodes a typed column as a cell.

    Files store JSON in string columns, so these are tagged ``t`` to avoid quoting them as JSON strings.
    """
    column = quote_name(field.name)
    if field.dataType == schemas.STRING:
        return f"'t' || {column}"
    if field.dataType == TimestampType():
        column = f"timestampadd(MICROSECOND, unix_micros({column}), TIMESTAMP_NTZ '1970-01-01')"
    text = (
        f"to_json({column})"
        if family_of(field.dataType) == "VARIANT"
        else f"string({column})"
    )
    return f"'{'n' if isinstance(field.dataType, NumericType) else 'o'}' || {text}"


def _castable_text_sql(cells: str, target: StructType) -> str:
    """Build SQL that maps each cell to a string to cast to its target type, or null if the value is invalid."""
    text = "substr(cell, 2)"
    is_number = "startswith(cell, 'n')"
    is_string = "left(cell, 1) IN ('s', 't')"
    rounded = f"string(try_cast({text} AS decimal(38, 0)))"

    def extract_significant_digits(number: str) -> str:
        return f"trim(BOTH '0' FROM regexp_replace({number}, '[eE].*|[^0-9]', ''))"

    # A number is an integer if and only if rounding preserves its significant digits.
    return f"""zip_with({cells}, {_array_sql([_get_type_name(field) for field in target])}, (cell, kind) -> CASE
        WHEN cell IS NULL THEN NULL
        WHEN kind IN ('bigint', 'int') THEN CASE
            WHEN {_rlike_sql(text, WHOLE_NUMBER_PATTERN)} THEN substring_index({text}, '.', 1)
            WHEN {is_number} AND {_rlike_sql(text, '^-?[0.]+[eE]')} THEN '0'
            WHEN {is_number} AND abs(try_cast({text} AS double)) BETWEEN 1 AND 1e19
                AND {extract_significant_digits(text)} = {extract_significant_digits(rounded)} THEN {rounded} END
        WHEN kind = 'double' THEN
            IF({is_number} AND {_rlike_sql(text, '[0-9]')} OR {_rlike_sql(text, DECIMAL_PATTERN)}, {text}, NULL)
        WHEN kind = 'string' THEN IF({is_string}, {text}, NULL)
        WHEN kind = 'timestamp_ntz' THEN
            IF({_rlike_sql(text, MILLISECOND_TIME_PATTERN)} OR NOT {is_string} AND {_rlike_sql(text, ISO_TIME_PATTERN)}, {text}, NULL)
        WHEN kind = 'date' THEN IF({_rlike_sql(text, ISO_TIME_PATTERN)}, {text}, NULL)
        WHEN kind = 'boolean' THEN IF({text} IN ('true', 'false'), {text}, NULL)
        WHEN startswith(cell, 's') THEN btrim(to_json(array({text})), '[]')
        ELSE {text}
    END)"""


def _cast_sql(expr: str, field: StructField) -> str:
    type_name = field.dataType.simpleString()
    cast_expr = f"try_cast({expr} AS {type_name})"
    return (
        f"coalesce(try_parse_json({expr}), {cast_expr})"
        if type_name == "variant"
        else cast_expr
    )


def _validate_records(df: DataFrame, target: StructType) -> DataFrame:
    """Validate rows using ``_record``: its error (``fault``), raw values (``given``) and cast inputs (``fitted``)."""
    value_exprs = [
        _cast_sql(f"get(_record.fitted, {index})", field)
        for index, field in enumerate(target)
    ]
    raw_exprs = {
        name: f"get(_record.given, {index})" for index, name in enumerate(target.names)
    }
    return _validate_rows(
        df, target, value_exprs, raw_exprs, "_record.fault", "record_json"
    )


def _validate_rows(
    df: DataFrame,
    target: StructType,
    value_exprs: list[str],
    raw_exprs: dict[str, str],
    error_expr: str,
    json_expr: str,
) -> DataFrame:
    """Convert rows to the target schema and set ``reject_reason`` on invalid rows.

    All expressions are SQL: ``value_exprs`` for the target columns, ``raw_exprs`` for the values before conversion,
    ``error_expr`` for any record-level error, and ``json_expr`` for the record's JSON string.
    """
    aliases = {name: f"_value{index}" for index, name in enumerate(target.names)}
    conversion_checks = [
        f"WHEN {aliases[name]} IS NULL AND {expr} IS NOT NULL THEN {quote_text(f'bad value for {name}')}"
        for name, expr in raw_exprs.items()
    ]
    null_checks = [
        f"WHEN {aliases[field.name]} IS NULL THEN {quote_text(f'{field.name} is missing')}"
        for field in target
        if not field.nullable
    ]
    reject_reason = F.expr(
        f"CASE WHEN {error_expr} IS NOT NULL THEN {error_expr} {' '.join(conversion_checks + null_checks)} END"
    )
    converted_df = df.selectExpr(
        "*",
        *(f"{expr} AS {alias}" for expr, alias in zip(value_exprs, aliases.values())),
    )
    return with_column_evaluated_once(
        converted_df, "reject_reason", reject_reason
    ).selectExpr(
        *schemas.FILE_ROW.names,
        f"IF(reject_reason IS NULL, NULL, {json_expr}) AS record_json",
        "reject_reason",
        *(f"{alias} AS {quote_name(name)}" for name, alias in aliases.items()),
    )
