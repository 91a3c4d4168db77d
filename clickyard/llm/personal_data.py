"""Find personal data in texts with built-in functions only.

Patterns propose spans, checksums (Luhn for cards, mod 97 for bank accounts)
and value ranges confirm them, and words nearby adjust their scores.  E-mail
and IP addresses, cards and phone numbers count whatever their score; the kinds
whose form alone says little need a score of ``LEAST_SCORE``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickyard.llm.spans import with_matches

DIGITS = "regexp_replace(s.hit, '[^0-9]', '')"
LUHN = f"""aggregate(transform(sequence(1, length({DIGITS})), i -> transform(array(
    cast(substr({DIGITS}, -i, 1) AS int) * (2 - i % 2)), d -> d div 10 + d % 10)[0]), 0L, (a, d) -> a + d) % 10 = 0"""
#: A letter counts as two digits (A: 10), so it moves the remainder by a factor of 100.
MOD_97 = """aggregate(split(concat(substr(replace(s.hit, ' ', ''), 5), left(s.hit, 4)), ''), 0, (a, c) -> CASE
    WHEN c = '' THEN a WHEN c < 'A' THEN (a * 10 + cast(c AS int)) % 97 ELSE (a * 100 + ascii(c) - 55) % 97 END) = 1"""
PART = "0*(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})"

#: kind: (pattern, condition on the text, condition on the match, score of the form, words that raise it).
#: A match can't begin inside a run of its first characters, unless the last match ended there; looking
#: back for that keeps long runs linear.  Possessive repeats keep Java from recursing on them.
KINDS = {
    "email": (r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
              "contains({text}, '@')", "true", 0.8, "mail|contact|write|reach"),
    "ip": (r"(?:(?<![0-9])|\G)[0-9]++(?:\.[0-9]++){3}", "contains({text}, '.')",
           f"s.hit RLIKE '^{PART}([.]{PART}){{3}}$'", 0.6, "address|host|server|login|ip"),
    "card": (r"[0-9](?:[ -]?[0-9])++", "{text} RLIKE '[0-9]'",
             f"CASE WHEN length({DIGITS}) BETWEEN 12 AND 19 THEN {LUHN} ELSE false END", 0.7,
             "card|visa|master|credit|debit|pay|expir"),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", "contains({text}, '+')",
              f"length({DIGITS}) BETWEEN 9 AND 15", 0.7, "phone|call|tel|mobile|fax"),
    "account": (r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?![A-Za-z0-9])",
                "{text} RLIKE '[A-Z][0-9]'", MOD_97, 0.9, "iban|bank|account|transfer"),
    "id_number": (r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])", "contains({text}, '-')",
                  "NOT s.hit RLIKE '^(000|666|9)' AND NOT s.hit RLIKE '-00-|-0000$'", 0.3, "ssn|social|security|insurance"),
}
BASE = ("email", "ip", "card", "phone")
CONTEXT, LEAST_SCORE = 0.2, 0.5


def find_personal_data(docs: DataFrame, text: str = "text", name: str = "personal_data") -> DataFrame:
    """Add ``name``: an array of (start, rank, end, kind, score), in the text's order.

    Places are code points, end exclusive; ``rank`` is the kind's place in
    ``KINDS``, which orders spans with one start.  A null or empty text has an
    empty array.  Rows are handled one by one, so repeated ones are alike; a
    column that has the name of the new one is replaced.
    """
    found = []
    for rank, (kind, (pattern, needs, valid, score, words)) in enumerate(KINDS.items()):
        column = f"__{kind}"
        docs = with_matches(docs, text, column, pattern, needs.format(text=text))
        scored = f"{score}D + if(s.near RLIKE '\\\\b({words})', {CONTEXT}D, 0D)"
        enough = "true" if kind in BASE else f"{scored} >= {LEAST_SCORE}D"
        docs = docs.withColumn(column, F.expr(f"""transform(filter({column}, s -> {valid} AND {enough}), s -> named_struct(
            'start', s.start, 'rank', {rank}, 'end', s.end, 'kind', '{kind}', 'score', {scored}))"""))
        found.append(column)
    return docs.withColumn(name, F.array_sort(F.concat(*found))).drop(*found)
