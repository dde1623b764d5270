"""Parse texts into templates with typed placeholders for numbers, names and units."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from plaintscope.llm import arrays
from plaintscope.llm.terms import split_terms

WORD, NUMBER, NAME, UNIT = range(4)

# English number words.
_NUMBER_WORDS = """
    zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen
    sixteen seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety
    hundred thousand million billion dozen
""".split()
# Units of length, area, mass, volume, time, money and physics. Each may take a plural suffix.
_UNIT_WORDS = """
    mm cm m km millimeter millimetre centimeter centimetre meter metre kilometer kilometre
    inch ft foot feet yd yard mi mile mph kph acre hectare
    mg g kg milligram gram kilogram kilo tonne ton oz ounce lb pound
    ml l milliliter millilitre liter litre cup pint quart gal gallon teaspoon tablespoon
    ms s sec second min minute h hr hour day week month year decade
    cent penny pence dollar euro yen yuan rupee peso usd eur gbp
    percent degree volt watt kw kwh joule calorie newton hz byte kb mb gb tb
""".split()
_UNITS = [unit + suffix for unit in _UNIT_WORDS for suffix in ("", "s", "es")]


class Reading(NamedTuple):
    """A batch of parsed templates: lowercased term hashes, term types and per-text offsets."""

    values: np.ndarray
    kinds: np.ndarray
    bounds: np.ndarray

    def symbols(self) -> np.ndarray:
        """Return the symbols used for matching: the hash for words, the type for placeholders."""
        return np.where(self.kinds == WORD, self.values, self.kinds)

    def literally(self) -> "Reading":
        """Return a copy that treats every term as a literal word, with no placeholders."""
        return self._replace(kinds=np.zeros_like(self.kinds))


def parse_templates(texts: pa.Array) -> Reading:
    """Split texts into terms and classify each as a word, number, name or unit.

    Digits and number words are numbers, and other capitalised terms are names. Units are only
    recognised directly after a number.
    """
    terms = split_terms(texts)
    lowercase_terms = pc.utf8_lower(terms.distinct)
    first_chars = pc.utf8_slice_codeunits(terms.distinct, 0, 1)

    def is_in(words: list[str]) -> np.ndarray:
        return np.asarray(
            pc.is_in(lowercase_terms, pa.array(words, lowercase_terms.type))
        )

    is_number = np.asarray(pc.ascii_is_decimal(first_chars)) | is_in(_NUMBER_WORDS)
    is_name = np.asarray(pc.utf8_is_upper(first_chars))
    term_types = (
        np.select([is_number, is_name], [NUMBER, NAME], WORD)
        .astype(np.uint8)
        .take(terms.numbers)
    )

    follows_number = np.append(False, term_types == NUMBER)
    follows_number[terms.bounds] = False
    unit_candidates = np.flatnonzero(follows_number)
    term_types[unit_candidates[is_in(_UNITS)[terms.numbers[unit_candidates]]]] = UNIT
    return Reading(
        arrays.hash_strings(lowercase_terms).take(terms.numbers),
        term_types,
        terms.bounds,
    )
