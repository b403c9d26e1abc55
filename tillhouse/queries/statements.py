"""The queries' results stated a second time, in plain DuckDB SQL over the input tables, to test them against.

Each ``sql/<query>.sql`` may read other queries by name, and may apply the cell rules below to a column.
"""

import re
from graphlib import TopologicalSorter
from importlib.resources import files

from tillhouse.functions import labels
from tillhouse.plans.calendar import FIXED_HOLIDAYS, LUNAR_NEW_YEAR

_SPACE = r"[\s\v\x{85}\pZ]"
_TRIMMED = f"regexp_replace(@1, '^{_SPACE}+|{_SPACE}+$', '', 'g')"


def _let(value: str, body: str) -> str:
    """``body`` with ``x`` bound to the value."""
    return f"list_transform([{value}], lambda x: {body})[1]"


def _parse_timestamp_sql(form: str) -> str:
    shape = form.replace(".", r"\.").replace("%Y", r"\d{4}")
    shape = re.sub(
        "%[dmHMS]", lambda _: r"\d\d" if form == "%Y%m%d" else r"\d\d?", shape
    )
    time = f"try_strptime(x, '{form}')"
    return f"if(regexp_full_match(x, '{shape}') AND year({time}) BETWEEN 1990 AND 2030, {time}, NULL)"


def _label(vocabulary: labels.LabelMapping) -> str:
    cases = (
        f"WHEN '{word}' THEN '{label}'"
        for label, words in vocabulary.spellings.items()
        for word in words
    )
    return f"CASE coalesce(@1, '') {' '.join(cases)} END"


_DATE_FORMATS = """%d/%m/%Y, %d-%m-%Y, %d.%m.%Y, %Y-%m-%d, %Y/%m/%d, %m/%d/%Y, %d/%m/%Y %H:%M:%S, %d-%m-%Y %H:%M:%S,
    %Y-%m-%d %H:%M:%S, %d/%m/%Y %H:%M, %Y%m%d"""
_CLEANED = _let(
    rf"regexp_replace(upper(regexp_replace({_TRIMMED}, '\p{{Cc}}', '', 'g')), '{_SPACE}+', ' ', 'g')",
    "if(x IN ('', 'NAN', 'NONE', 'NULL', 'NA', 'N/A', '#N/A'), NULL, x)",
)
_NUMBER = _let(
    _TRIMMED,
    r"if(regexp_full_match(x, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?'), try_cast(x AS DECIMAL(38, 26)), NULL)",
)
_CENTS = "{'top': (100 * (@1))::HUGEINT * (10 ** @3)::HUGEINT, 'bottom': (100 * (@2))::HUGEINT}"
_AS_DECIMAL = "::DECIMAL(33, 0) * (10 ** -@3)::DECIMAL(5, 4)"

# SQL for each rule, with @1, @2 and @3 standing for its arguments. Arguments cannot hold parentheses.
CELL_RULES = {
    "cleaned": _CLEANED,
    "titled": r"""array_to_string(list_transform(regexp_extract_all(@1, '\pL+|\PL'),
        lambda word: word[1] || lower(word[2:])), '')""",
    "time_in": _let(
        _TRIMMED,
        f"coalesce({', '.join(_parse_timestamp_sql(form.strip()) for form in _DATE_FORMATS.split(','))})",
    ),
    "number_in": _NUMBER,
    "whole_in": f"coalesce(trunc({_NUMBER}), 0)::BIGINT",
    "money_in": f"coalesce(round({_NUMBER}, 2), 0)::DECIMAL(18, 2)",
    "name_in": rf"""nullif(array_to_string(list_transform(
        string_split(trim(regexp_replace({_CLEANED}, '^((ÔNG|BÀ|ANH|CHỊ) |(ÔNG|BÀ|MR|MRS|MS)\.)', '')), ' '),
        lambda word: word[1] || lower(word[2:])), ' '), '')""",
    "phone_in": _let(
        r"regexp_replace(@1, '\D', '', 'g')",
        "if(length(x) BETWEEN 9 AND 15, regexp_replace(x, '^84', '0'), NULL)",
    ),
    "email_in": _let(
        f"lower({_CLEANED})",
        r"if(regexp_full_match(x, '[\w.%+-]+@[a-z\d.-]+\.[a-z][a-z]+'), x, NULL)",
    ),
    "holiday_on": f"""if(@1::TEXT IN {LUNAR_NEW_YEAR}, 'Tết Nguyên đán ' || year(@1),
        MAP {FIXED_HOLIDAYS}[strftime(@1, '%m-%d')])""",
    "half_away": _let(
        _CENTS,
        f"(sign(x.top) * ((2 * abs(x.top) + x.bottom) // (2 * x.bottom))){_AS_DECIMAL}",
    ),
    "half_even": _let(
        _CENTS,
        f"((2 * x.top + x.bottom) // (2 * x.bottom) - ((2 * x.top) % (4 * x.bottom) = x.bottom)::INT){_AS_DECIMAL}",
    ),
    **{
        f"{name.lower()}_label": _label(value)
        for name, value in vars(labels).items()
        if isinstance(value, labels.LabelMapping)
    },
}
_RULE_CALL = re.compile(rf"\b({'|'.join(CELL_RULES)})\(([^()]*)\)")


def _expand_rule_call(call: re.Match) -> str:
    arguments = call[2].split(",")
    return (
        "("
        + re.sub(
            r"@(\d)",
            lambda place: arguments[int(place[1]) - 1].strip(),
            CELL_RULES[call[1]],
        )
        + ")"
    )


def statements() -> dict[str, str]:
    """For each query that SQL can state, one self-contained statement."""
    scripts = files(__package__).joinpath("sql").iterdir()
    bodies = {
        script.name.removesuffix(".sql"): script.read_text(encoding="utf-8")
        for script in scripts
    }
    reads = {
        name: set(re.findall(r"(?:FROM|JOIN) (\w+)", body)) & bodies.keys()
        for name, body in bodies.items()
    }
    needs: dict[str, list[str]] = {}
    for name in TopologicalSorter(reads).static_order():
        needs[name] = list(
            dict.fromkeys(
                [*(step for read in sorted(reads[name]) for step in needs[read]), name]
            )
        )

    def statement(name: str) -> str:
        steps = (
            f"{step} AS MATERIALIZED (\n{_RULE_CALL.sub(_expand_rule_call, bodies[step])})"
            for step in needs[name]
        )
        return f"WITH {', '.join(steps)}\nSELECT * FROM {name}"

    return {name: statement(name) for name in sorted(bodies)}
