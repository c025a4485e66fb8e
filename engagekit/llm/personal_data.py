"""Replacing personal data and secrets with surrogates of the same kind.

A surrogate keeps the format of what it replaces: digits stay digits, vowels
vowels, capitals capitals, within the same script; separators, country codes,
top-level domains, titles and the last letter of a name (which often shows
the gender) stay as they are.

Surrogates come from a keyed permutation of the strings of one format. The
same value therefore always gets the same surrogate, in every document, and
different values get different ones; case and separators play no part, so
that two spellings of a phone number still agree. Values of different kinds
could still meet, so all surrogates are compared before the result is given
out, and if two values share one, all but one of them get another.

Everything is made of built-in functions.
"""

from __future__ import annotations

import hashlib
import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from engagekit.llm.text import read
from engagekit.session import fresh_location
from engagekit.sources.store import materialize

# Letters that may stand for each other: digits, then vowels and consonants by script and case.
ALPHABETS = (
    "0123456789",
    "aeiou", "AEIOU", "bcdfghjklmnpqrstvwxyz", "BCDFGHJKLMNPQRSTVWXYZ",
    "áéíóúàèìòùâêîôûäëïöü", "ÁÉÍÓÚÀÈÌÒÙÂÊÎÔÛÄËÏÖÜ",
    "аеиоуыэюя", "АЕИОУЫЭЮЯ", "бвгджзклмнпрстфхцчшщ", "БВГДЖЗКЛМНПРСТФХЦЧШЩ",
    "αεηιουω", "ΑΕΗΙΟΥΩ", "βγδζθκλμνξπρστφχψ", "ΒΓΔΖΘΚΛΜΝΞΠΡΣΤΦΧΨ",
)
HEX = ("0123456789abcdef", "0123456789ABCDEF")

# Titles that come before a name.
TITLES = ("Mr", "Mrs", "Ms", "Miss", "Dr", "Prof", "Herr", "Frau", "Señor", "Señora", "Sr", "Sra", "Don", "Doña",
          "Monsieur", "Madame", "Mme", "Mlle", "Г-н", "Г-жа", "Κύριος", "Κυρία")

_TITLE = rf"(?<![\p{{L}}\p{{N}}])(?:{'|'.join(TITLES)})\.? "
_NAME = r"\p{Lu}[\p{L}'’-]{0,100}\p{L}"
TITLED_NAME = rf"{_TITLE}{_NAME}(?: {_NAME})?"
_OCTET = r"(?:25[0-5]|2[0-4]\d|[01]?\d?\d)"
ADDRESS = rf"{_OCTET}(?:\.{_OCTET}){{3}}"
# International calling codes: none is the beginning of another.
_COUNTRY = r"(?:[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3})"
COUNTRY_CODE = rf"^[+](?:\d{{1,3}}(?=[ ./(-])|{_COUNTRY})(?:[ .-]?[(]0[)])?"  # +44 (0)20 is +44 20
_DATE = r"\d\d[./-]\d\d[./-](?:19|20)\d\d(?!\d)"
# The more exact forms come first, so that a number next to a phone number isn't taken for a part of it.
PHONES = (
    r"\+1[ .-]?(?:\(\d{3}\)|\d{3})[ .-]?\d{3}[ .-]?\d{4}",  # +14155550123
    r"\+\d{2,3}[ .-]?(?:\(0\)[ .-]?)?\d(?:[ .-]\d\d){4}",  # +33 6 12 34 56 78
    r"\+\d{1,3}[ .-]?(?:\(\d{2,4}\)|\d{2,4})[ .-]?\d{3,4}[ .-]\d{3,4}(?![ .-]?\d)",  # +44 20 7946 0958
    r"\+\d(?:[ ./-]?\(?\d\)?){7,14}",  # +49 30 12345678
    rf"(?!{_DATE})0\d(?:[ .-]?\d\d){{4}}",  # 06 12 34 56 78
    rf"(?!{_DATE})(?=\(?(?:\d[ ./)-]{{0,3}}){{9}})(?:\(0\d{{1,5}}\)|0\d{{1,5}})(?: ?[/-] ?|[ .])?"
    r"(?:\d{5,9}|\d{2,5}(?:[ .-]\d{2,5}){1,3})",  # 030 12345678, 0171/1234567, 044 123 45 67
    r"(?:\([2-9]\d\d\)|[2-9]\d\d)[ .-]?[2-9]\d\d[ .-]?\d{4}",  # 4155550123
    r"[6-9]\d{4}[ -]\d{5}",  # 98765 43210
    r"[5-9]\d\d(?:[ .-]\d\d){3}",  # 612 34 56 78
    r"(?<!\d[ .-])[2-9]\d(?: \d\d){3}(?! ?\d)",  # 22 33 44 55
)
# Everything that repeats has a limit, as repeated groups take room on the stack, and letters are replaced one by one:
# a domain name has at most 127 labels of 63 letters, and runs of more than 4,096 letters are data rather than secrets.
PATTERNS = {
    "email": r"(?<![\p{L}\p{N}._%+-])[\p{L}\p{N}._%+-]{1,256}+@[\p{L}\p{N}-]{1,63}(?:\.[\p{L}\p{N}-]{1,63}){0,126}\.\p{L}{1,63}",
    "hex secret": r"(?<![\p{L}\p{N}])(?:(?=[a-f]*+\d)[0-9a-f]{24,4096}|(?=[A-F]*+\d)[0-9A-F]{24,4096})(?![\p{L}\p{N}])",
    "secret": r"(?<![\p{L}\p{N}_-])(?=[A-Za-z_-]*+\d)(?=[0-9_-]*+[A-Za-z])[A-Za-z0-9_-]{20,4096}(?![\p{L}\p{N}_-])",
    "IP address": rf"(?<![\d.]){ADDRESS}(?!\.?\d)",
    "card, account or social security number": r"(?<![\d.])\d(?:[ -]?\d){12,18}(?!\d)|(?<![\d-])\d{3}-\d{2}-\d{4}(?![\d-])",
    "phone number": rf"(?<![\p{{L}}\d+]|\d\.)(?:{'|'.join(PHONES)})(?!\d)"
                    r"|(?<![\d.+])(?:\+\d{1,3}[ .-]?)?(?:\(\d{2,4}\)|\d{2,4})[ .-]?\d{3,4}[ .-]\d{3,4}(?!\d)",
    "name": TITLED_NAME,
}
_ANY = "|".join(f"(?:{p})" for p in PATTERNS.values())
_SYMBOL = "struct<c:string,first:int,size:int,v:int>"


def _quoted(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _symbols(word: str, alphabets: tuple[str, ...]) -> str:
    """Each character with its alphabet's place and size, and its own place in that alphabet."""
    letters = "".join(alphabets)
    first, cases = 1, []
    for alphabet in alphabets:
        cases.append(f"when p < {first + len(alphabet)} then named_struct('c', c, 'first', {first}, "
                     f"'size', {len(alphabet)}, 'v', p - {first})")
        first += len(alphabet)
    one = f"case when p = 0 then named_struct('c', c, 'first', 0, 'size', 1, 'v', 0) {' '.join(cases)} end"
    pairs = f"transform(filter(split({word}, ''), c -> c != ''), c -> named_struct('c', c, 'p', instr({_quoted(letters)}, c)))"
    return f"transform({pairs}, x -> {one.replace('p ', 'x.p ').replace(chr(39) + 'c' + chr(39) + ', c', chr(39) + 'c' + chr(39) + ', x.c')})"


def _moved(symbols: str, seed: str) -> str:
    """Move every symbol within its alphabet, by an amount that depends on those before it, and reverse the order."""
    new = "cast(pmod(s.v + pmod(a.h, s.size), s.size) as int)"
    return f"""aggregate({symbols}, named_struct('h', {seed}, 'out', cast(array() as array<{_SYMBOL}>)),
        (a, s) -> named_struct(
            'h', if(s.size = 1, a.h, xxhash64(a.h, {new})),
            'out', concat(a.out, array(named_struct('c', s.c, 'first', s.first, 'size', s.size, 'v', {new})))),
        a -> reverse(a.out))"""


def _permuted(symbols: str, seed: str) -> str:
    """Two passes, forth and back, so that every symbol depends on all others."""
    return _moved(_moved(symbols, seed), f"({seed} ^ 21845L)")


def _word(word: str, seed: str, alphabets: tuple[str, ...] = ALPHABETS) -> str:
    letters = _quoted("".join(alphabets))
    return (f"array_join(transform({_permuted(_symbols(word, alphabets), seed)}, "
            f"s -> if(s.size = 1, s.c, substr({letters}, s.first + s.v, 1))), '')")


def _is_address(value: str) -> str:
    return f"{value} rlike {_quoted(f'^{ADDRESS}$')}"


def _identity(value: str) -> str:
    """SQL for what all spellings of the detected ``value`` have in common, and no other value has.

    It leaves out just what a surrogate takes over unchanged or doesn't
    depend on, so that different values have different surrogates.
    """
    return rf"""case
        when {_is_address(value)} then array_join(transform(split({value}, '[.]'), o -> cast(cast(o as int) as string)), '.')
        when contains({value}, '@') or not {value} rlike '[0-9]' then lower({value})
        else lower(regexp_replace({value}, {_quoted(COUNTRY_CODE + '|[ ./()-]')}, ''))
    end"""


def surrogate(value: str, seed: str) -> str:
    """SQL for the surrogate of the detected ``value``; both arguments are SQL expressions, ``seed`` a bigint."""
    octets = (f"transform(split({value}, '[.]'), o -> "
              "named_struct('c', o, 'first', 0, 'size', 256, 'v', cast(o as int)))")
    title = f"regexp_extract({value}, {_quoted(f'^(?:{_TITLE})?')}, 0)"
    names = f"split(substr({value}, length({title}) + 1), ' ')"
    country = f"regexp_extract({value}, {_quoted(COUNTRY_CODE)}, 0)"
    return f"""case
        when contains({value}, '@') then concat(
            {_word(f"regexp_extract({value}, '^(.*)[.][^.]+$', 1)", seed)}, regexp_extract({value}, '[.][^.]+$', 0))
        when {_is_address(value)} then
            array_join(transform({_permuted(octets, seed)}, s -> cast(s.v as string)), '.')
        when {value} rlike '^([0-9a-f]{{24,}}|[0-9A-F]{{24,}})$' and {value} rlike '[A-Fa-f]' then
            if({value} rlike '[a-f]', {_word(value, seed, HEX[:1])}, {_word(value, seed, HEX[1:])})
        when {value} rlike '[0-9]' then concat({country}, {_word(f"substr({value}, length({country}) + 1)", seed)})
        else concat({title}, array_join(transform({names}, n -> concat({_word("left(n, length(n) - 1)", seed)}, right(n, 1))), ' '))
    end"""


def _found(docs: DataFrame, seed: int) -> DataFrame:
    """``docs`` with __row, __values (what is to be replaced, in order), __new (the surrogates) and __rest (the text between)."""
    names = F.expr(f"regexp_extract_all(text, {_quoted(TITLED_NAME)}, 0)")
    # names that follow a title are also found where they stand alone in the same document
    alone = F.expr(f"""array_distinct(flatten(transform(__names, n ->
        split(regexp_replace(n, {_quoted('^' + _TITLE)}, ''), ' '))))""")
    pattern = F.when(F.size("__names") > 0, F.concat(
        F.lit(_ANY + r"|(?<![\p{L}\p{N}])(?:"), F.array_join(alone, "|"), F.lit(r")(?![\p{L}\p{N}])"))).otherwise(F.lit(_ANY))
    found = (docs.withColumn("__names", F.coalesce(names, F.array().cast("array<string>")))
             .withColumn("__pattern", pattern)
             .withColumn("__values", F.when(F.col("text").rlike("[0-9@]") | (F.size("__names") > 0),
                                            F.expr("regexp_extract_all(text, __pattern, 0)")))
             .withColumn("__new", F.expr(f"transform(__values, v -> {surrogate('v', f'{seed}L')})"))
             .withColumn("__rest", F.when(F.size("__values") > 0, F.expr("split(text, __pattern, -1)"))))
    # a text is stored once, whole or in parts
    text = F.when(~F.coalesce(F.size("__values") > 0, F.lit(False)), F.col("text"))
    return found.select(*[text.alias(c) if c == "text" else F.col(c) for c in docs.columns], "__values", "__new", "__rest",
                        F.monotonically_increasing_id().alias("__row"))


def _changes(found: DataFrame, seed: int, where: str) -> DataFrame | None:
    """(value, new) for the values whose first surrogate belongs to another value; None if there are none.

    Spellings of one value change together. Surrogates are compared by a
    64-bit hash: if two hashes agree by accident, one value changes without need.
    """
    marks = [F.expr(f"xxhash64({_identity('value')})").alias("id"), F.expr(f"xxhash64({_identity('new')})").alias("mark")]
    values = materialize(
        found.select(F.explode(F.arrays_zip("__values", "__new")).alias("p")).select(
            F.col("p.__values").alias("value"), F.col("p.__new").alias("new")).distinct()
        .select("value", "new", *marks, F.lit(0).alias("turn")), f"{where}/values0")
    turn = 0
    while True:
        shared = (values.groupBy("mark").agg(F.min("id").alias("keeps"), F.max("id").alias("last"))
                  .where(F.col("keeps") < F.col("last")).select("mark", "keeps"))
        moving = materialize(values.join(shared, "mark").where(F.col("id") > F.col("keeps")).select("id").distinct(),
                             f"{where}/moving{turn}")
        if moving.isEmpty():
            return values.where("turn > 0").select("value", "new") if turn else None
        turn += 1
        again = values.join(moving, "id", "left_semi").select(
            "value", F.expr(surrogate("value", f"xxhash64({seed}L, {turn})")).alias("new")).select(
            "value", "new", *marks, F.lit(turn).alias("turn"))
        values = materialize(values.join(moving, "id", "left_anti").select(*again.columns).unionByName(again),
                             f"{where}/values{turn}")


def replace_personal_data(docs: DataFrame, key: str | None = None) -> DataFrame:
    """``docs`` with the same rows and columns, and surrogates for personal data in ``text``.

    Also adds n_replaced, the number of surrogates in the text (a column of
    that name is replaced). With the same ``key``, runs over the same texts
    agree with each other; without one, a random key serves this run alone.
    NULL, empty and clean texts stay as they are, and repeated rows stay
    equal. Texts are searched once, whatever their length and however many
    surrogates have to be changed. An empty table gives an empty result.
    """
    docs = docs.drop("n_replaced")
    seed = int.from_bytes(hashlib.blake2b((key or secrets.token_hex(16)).encode(), digest_size=8).digest(), "big") >> 2
    where = fresh_location(docs.sparkSession, "surrogates")
    found = materialize(_found(docs, seed), f"{where}/found")
    changes = _changes(found, seed, where)
    if changes is not None:
        places = found.select("__row", F.posexplode("__values").alias("at", "value"))
        changed = places.join(changes, "value").groupBy(F.col("__row").alias("__of")).agg(
            F.map_from_entries(F.collect_list(F.struct("at", "new"))).alias("__changed"))
        found = found.join(changed, F.col("__row") == F.col("__of"), "left").withColumn(
            "__new", F.expr("if(__changed is null, __new, transform(__new, (n, i) -> coalesce(__changed[i], n)))"))
    text = F.expr("array_join(transform(__rest, (t, i) -> concat(t, coalesce(get(__new, i), ''))), '')")
    return found.select(*[F.coalesce(text, F.col("text")).alias(c) if c == "text" else F.col(c) for c in docs.columns],
                        F.greatest(F.size("__values"), F.lit(0)).alias("n_replaced"))


def documents_without_personal_data(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document of ``documents`` with surrogates for personal data: doc_id, text, n_replaced."""
    return replace_personal_data(read(spark, base_dir, "documents").select("doc_id", "text"))
