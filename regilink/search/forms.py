"""Search query parsing: the supported query forms and what each matches.

==========  =======================  ==========================================================
terms       ``club tennis``          all words, in either field
phrase      ``"club de tennis"``     consecutive words in one field
prefix      ``ten*``                 a word with this prefix
boolean     ``a b NOT c``            two plain queries joined by AND, OR or NOT
field       ``name : tennis``        a word or phrase in the given field
initial     ``^club``                a word or phrase at the start of a field
near        ``NEAR(a "b c", 2)``     words or phrases within a given distance in one field
expression  ``(a OR b*) NOT "c d"``  any mix of words, prefixes and phrases; NOT binds tightest
==========  =======================  ==========================================================

All forms are parsed to the same schema. A field's tokens are joined as ``^ club de tennis `` and a
*search term* is a substring to find in that text: `` club ``, `` ten``, `` de tennis `` or
``^ club ``. An *operand* is a list of search terms that must all match, and the *shape* is a
boolean expression template, such as ``(_|_)!_``, that defines how the operands combine.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    array_size,
    call_function,
    coalesce,
    col,
    concat,
    concat_ws,
    get,
    inline,
    lit,
    regexp_extract,
    regexp_replace,
    replace,
    sha1,
    sort_array,
    split,
    struct,
    to_json,
    transform,
    translate,
    trim,
    unhex,
    when,
)

from regilink.functions.text import TOKEN, find_all, fold_case_and_accents, occurrences
from regilink.search.index import FIELDS, STORED_FIELDS

TERMS = "terms"
PHRASE = "phrase"
PREFIX = "prefix"
BOOLEAN = "boolean"
FIELD = "field"
INITIAL = "initial"
NEAR = "near"
EXPRESSION = "expression"

# Maximum number of tokens between the items of a NEAR query when no distance is given.
DEFAULT_NEAR_DISTANCE = 10

# The columns that define a query branch.
BRANCH = ["shape", "operands", "field", "distance"]

_OPERATOR_SYMBOLS = {"AND": "&", "OR": "|", "NOT": "!"}
_OPERATOR = f"({'|'.join(_OPERATOR_SYMBOLS)})"
_LETTER = r"[\p{L}\p{N}]"
_QUOTED = r'"[^"]*+"'
_ITEM = rf"(?:{_LETTER}++|{_QUOTED})"
_OPERAND = rf"{_QUOTED}|(?<!{_LETTER})(?!{_OPERATOR}(?!{_LETTER})){_LETTER}++\*?"

_PATTERNS = {
    PHRASE: rf"\A{_QUOTED}\z",
    PREFIX: rf"\A{_LETTER}++\*\z",
    FIELD: rf"\A({'|'.join(FIELDS + STORED_FIELDS)}) *+: *+({_ITEM})\z",
    INITIAL: rf"\A\^{_ITEM}\z",
    NEAR: rf"\ANEAR\(({_ITEM}(?: ++{_ITEM})++)(?:, ?([0-9]++))?\)\z",
}
_BINARY_EXPRESSION = rf"(?s)\A(.*?) {_OPERATOR} (.*)\z"


def is_plain(text: Column) -> Column:
    """Check whether the text contains at least one token and no query syntax."""
    return text.rlike(TOKEN) & ~text.rlike(rf'["*^:()]|(?:\A| ){_OPERATOR}(?: |\z)')


def join_tokens(tokens: Column) -> Column:
    """Join a field's tokens into the string that search terms are matched against."""
    return concat_ws(" ", lit("^"), tokens, lit(""))


Combine = Callable[[Column, Column], Column]


def reduce_shape(
    shape: Column, values: Column, and_op: Combine, or_op: Combine, and_not_op: Combine
) -> Column:
    """Evaluate a shape in a single pass, given one non-null value per operand.

    Each open group has a frame with its completed ``alternatives``, its current ``conjunction``,
    and whether the next operand is negated. Enclosing frames are kept on the ``outer`` stack.
    """
    typed_null = get(values, -1)

    def make_frame(
        alternatives: Column, conjunction: Column, negate_next: bool = False
    ) -> Column:
        return struct(
            alternatives.alias("alternatives"),
            conjunction.alias("conjunction"),
            lit(negate_next).alias("excludes"),
        )

    def evaluate(frame: Column) -> Column:
        left = frame["alternatives"]
        right = frame["conjunction"]
        return when(left.isNull(), right).otherwise(or_op(left, right))

    def add_operand(frame: Column, value: Column) -> Column:
        left = frame["conjunction"]
        combined = when(left.isNull(), value).when(
            frame["excludes"], and_not_op(left, value)
        )
        return make_frame(
            frame["alternatives"], combined.otherwise(and_op(left, value))
        )

    def make_state(frame: Column, stack: Column, pos: Column) -> Column:
        return struct(frame.alias("own"), stack.alias("outer"), pos.alias("used"))

    def step(acc: Column, symbol: Column) -> Column:
        frame = acc["own"]
        stack = acc["outer"]
        pos = acc["used"]
        after_pop = add_operand(stack[0], evaluate(frame)), F.slice(
            stack, 2, array_size(stack)
        )
        return (
            when(
                symbol == "_",
                make_state(add_operand(frame, values[pos]), stack, pos + 1),
            )
            .when(
                symbol == "|",
                make_state(make_frame(evaluate(frame), typed_null), stack, pos),
            )
            .when(
                symbol == "!",
                make_state(frame.withField("excludes", lit(True)), stack, pos),
            )
            .when(
                symbol == "(", make_state(empty_frame, concat(array(frame), stack), pos)
            )
            .when(symbol == ")", make_state(*after_pop, pos))
            .otherwise(acc)
        )

    empty_frame = make_frame(typed_null, typed_null)
    initial_state = make_state(empty_frame, array(empty_frame), lit(0))
    return aggregate(
        split(shape, ""), initial_state, step, lambda acc: evaluate(acc["own"])
    )


def _is_well_formed(shape: Column) -> Column:
    def update_depth(depth: Column, bracket: Column) -> Column:
        return when(bracket == "(", depth + 1).when(depth > 0, depth - 1)

    is_balanced = aggregate(find_all(shape, "[()]"), lit(0), update_depth) == 0
    return shape.rlike(r"\A\(*+_\)*+(?:[&|!]\(*+_\)*+)*+\z") & is_balanced


def _encode_operators(text: Column) -> Column:
    for operator, symbol in {**_OPERATOR_SYMBOLS, " ": ""}.items():
        text = replace(text, lit(operator), lit(symbol))
    return text


def _expression_shape(text: Column) -> Column:
    sanitized_text = translate(text, "_&|!", "????")
    return _encode_operators(regexp_replace(sanitized_text, _OPERAND, "_"))


def _split_binary_expression(text: Column) -> list[Column]:
    return [regexp_extract(text, _BINARY_EXPRESSION, group) for group in (1, 3)]


def search_form(query: Column) -> Column:
    """Return the name of the query's form, or null if the query is malformed."""
    text = trim(query)
    form = when(is_plain(text), TERMS)
    for name, pattern in _PATTERNS.items():
        form = form.when(text.rlike(pattern), name)
    left, right = _split_binary_expression(text)
    is_expression = _is_well_formed(_expression_shape(text))
    return form.when(is_plain(left) & is_plain(right), BOOLEAN).when(
        is_expression, EXPRESSION
    )


def _search_terms(operand: Column) -> Column:
    def build_term(item: Column) -> Column:
        start = when(item.startswith("^"), "^").otherwise("")
        # An item with no tokens yields two consecutive spaces, which never match a field.
        words = array_join(find_all(item, TOKEN), " ")
        return concat_ws(" ", start, words, when(~item.endswith("*"), ""))

    items = find_all(fold_case_and_accents(operand), rf"\^?(?:{_QUOTED}|{TOKEN}\*?)")
    return sort_array(array_distinct(transform(items, build_term)))


def _split_disjuncts(shape: Column, operands: Column) -> Column:
    """Split a query at each OR. Queries with parentheses are kept as a single branch."""

    def build_disjunct(part: Column, pos: Column) -> Column:
        offset = occurrences(
            call_function("substring_index", shape, lit("|"), pos), "_"
        )
        part_operands = F.slice(operands, offset + 1, occurrences(part, "_"))
        return struct(part.alias("shape"), part_operands.alias("operands"))

    parts = when(shape.contains("("), array(shape)).otherwise(split(shape, r"\|"))
    return transform(parts, build_disjunct)


def search_branches(requests: DataFrame, form: str | None = None) -> DataFrame:
    """Parse each distinct, well-formed ``q`` into branches, optionally filtering by ``form``.

    A query returns the union of its branches' matches. Identical normalized branches share a
    ``branch_id``, so a frequent term is looked up only once across all queries, regardless of case
    or accents.
    """
    text, kind = trim("q"), col("form")

    def extract_group(form_name: str, group: int) -> Column:
        return regexp_extract(text, _PATTERNS[form_name], group)

    operator = _encode_operators(regexp_extract(text, _BINARY_EXPRESSION, 2))
    shape = (
        when(kind == EXPRESSION, _expression_shape(text))
        .when(kind == BOOLEAN, concat(lit("_"), operator, lit("_")))
        .otherwise("_")
    )
    operand_texts = (
        when(kind == EXPRESSION, find_all(text, _OPERAND))
        .when(kind == BOOLEAN, array(*_split_binary_expression(text)))
        .when(kind == FIELD, array(extract_group(FIELD, 2)))
        .when(kind == NEAR, array(extract_group(NEAR, 1)))
        .otherwise(array(text))
    )
    distance = coalesce(
        extract_group(NEAR, 2).try_cast("double"), lit(DEFAULT_NEAR_DISTANCE)
    )
    return (
        requests.select("q")
        .distinct()
        .withColumn("form", search_form(col("q")))
        .filter(kind.isNotNull() if form is None else kind == form)
        .select(
            "q",
            shape.alias("shape"),
            transform(operand_texts, _search_terms).alias("operands"),
            when(kind == FIELD, extract_group(FIELD, 1)).alias("field"),
            when(kind == NEAR, distance).alias("distance"),
        )
        .select(
            "q",
            inline(_split_disjuncts(col("shape"), col("operands"))),
            "field",
            "distance",
        )
        .withColumn("branch_id", unhex(sha1(to_json(struct(*BRANCH)))))
    )
