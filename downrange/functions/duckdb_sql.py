"""The row-level rules once more, in DuckDB's dialect, for the SQL that cross-checks the jobs."""

from string import ascii_lowercase, ascii_uppercase

_HOURS_MINUTES = "([01][0-9]|2[0-3]):[0-5][0-9]"
_ISO_DATE_PATTERN = rf"\d{{4}}-\d\d-\d\d([T ]{_HOURS_MINUTES}:[0-5][0-9](\.\d+)?(Z|[+-]{_HOURS_MINUTES})?)?"


def json_value(text: str) -> str:
    """Text as JSON if it is well-formed, else null."""
    return f"TRY_CAST({text} AS JSON)"


def json_array(text: str) -> str:
    """Text as JSON if it is a well-formed array, else null."""
    return f"(CASE WHEN json_type({json_value(text)}) = 'ARRAY' THEN {json_value(text)} END)"


def items(text: str) -> str:
    """The elements of a JSON array as a list; empty for any other text."""
    return f"coalesce(json_extract({json_array(text)}, '$[*]'), [])"


def json_strings(text: str) -> str:
    """The string elements of a JSON array as a list."""
    return f"[json_extract_string(e, '$') FOR e IN {items(text)} IF json_type(e) = 'VARCHAR']"


def label(value: str) -> str:
    """Text with outer spaces stripped and A-Z lower-cased."""
    return f"translate(trim({value}, ' '), '{ascii_uppercase}', '{ascii_lowercase}')"


def labels(column: str) -> str:
    """The labels of a JSON list, repeats included."""
    return f"[{label('s')} FOR s IN {json_strings(column)} IF trim(s, ' ') <> '']"


def text(path: str, doc: str = "doc") -> str:
    """A text field."""
    return f"json_extract_string({json_value(doc)}, '$.{path}')"


def kind(path: str, doc: str = "doc") -> str:
    """The JSON type of a field, or null if it is absent."""
    return f"json_type({json_value(doc)}, '$.{path}')"


def integer(path: str, doc: str = "doc") -> str:
    """An integer field."""
    value = f"TRY_CAST({text(path, doc)} AS BIGINT)"
    return f"(CASE WHEN {kind(path, doc)} IN ('BIGINT', 'UBIGINT') THEN {value} END)"


def number(path: str, doc: str = "doc") -> str:
    """A number field."""
    value = f"TRY_CAST({text(path, doc)} AS DOUBLE)"
    return f"(CASE WHEN {kind(path, doc)} IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN {value} END)"


def flag(path: str, doc: str = "doc") -> str:
    """A flag field as 0, 1 or null."""
    value = text(path, doc)
    return f"""(CASE {kind(path, doc)}
        WHEN 'BOOLEAN' THEN {value} = 'true'
        WHEN 'VARCHAR' THEN {value} <> ''
        WHEN 'ARRAY' THEN {value} <> '[]'
        WHEN 'OBJECT' THEN {value} <> '{{}}'
        ELSE {number(path, doc)} <> 0 END)::INTEGER"""


def array(path: str) -> str:
    """A list field as JSON text, empty if it holds no array."""
    return f"(CASE WHEN {kind(path)} = 'ARRAY' THEN {text(path)} ELSE '[]' END)"


def date(value: str) -> str:
    """The date as written in valid date text, else null."""
    valid = f"regexp_full_match({value}, '{_ISO_DATE_PATTERN}') AND {value} >= '0001'"
    return f"(CASE WHEN {valid} THEN TRY_CAST(left({value}, 10) AS DATE) END)"


def epoch_seconds(value: str) -> str:
    """The epoch seconds of valid date text, else null."""
    offset = rf"regexp_extract({value}, '([+-])(\d\d):(\d\d)$', ['sign', 'h', 'm'])"
    minutes = f"(TRY_CAST(({offset}).h AS INT) * 60 + TRY_CAST(({offset}).m AS INT))"
    shift = f"coalesce({minutes} * IF(({offset}).sign = '-', -60, 60), 0)"
    clock = f"epoch(TRY_CAST(left({value}, 19) AS TIMESTAMP))::BIGINT"
    return f"(CASE WHEN {date(value)} IS NOT NULL THEN {clock} - {shift} END)"


def percent(part: str, whole: str, places: int = 2) -> str:
    """One count as a percentage of another, rounded half up."""
    scale = 10**places
    return f"((({part}) * {200 * scale} + ({whole})) // nullif(2 * ({whole}), 0))::DOUBLE / {scale}"
