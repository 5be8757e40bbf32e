"""Heuristic labeling functions that vote on whether a candidate span is PII.

A labeler maps a candidate (``kind``, ``value``, the text ``before`` it, and whether it passed format validation) to
`FOR`, `AGAINST` or `ABSTAIN`. Labelers may be noisy: the reliability of each is estimated from the corpus.
"""

from collections.abc import Callable, Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    arrays_overlap,
    coalesce,
    concat,
    lit,
    lower,
    regexp_extract_all,
    rtrim,
    split,
    substring_index,
    when,
)

Labeler = Callable[[Column], Column]

FOR, ABSTAIN, AGAINST = 1, 0, -1

# Common given names and surnames in English, German, French and Spanish.
GIVEN_NAMES = """
    ahmed alice andreas anna antonio barbara carlos carmen catherine charles claire daniel david elizabeth emily emma
    fatima francisco george hans helen isabel jacques james jane javier jean jennifer jessica john josé joseph juan
    julia jürgen karen klaus laura linda louis lucía luis manuel margaret maria maría marie mary matthew michael michel
    miguel mohammed monika nathalie nicolas oliver olivia patricia paul pedro peter philippe pierre priya richard robert
    sabine sarah sophie stefan susan thomas ursula william wolfgang
"""
SURNAMES = """
    anderson becker bernard brown chen clark davies davis doe dubois dupont durand evans fernández fischer garcia garcía
    gonzález harris hernández hoffmann jackson johnson jones khan kim laurent lee lefebvre leroy lewis lópez martin
    martínez meyer miller moore moreau müller nguyen patel pérez petit roberts robinson rodríguez sánchez schmidt
    schneider schulz singh smith taylor thompson wagner walker wang weber williams wilson wright
"""
STREET_WORDS = "avenida avenue boulevard calle close court crescent drive lane place plaza road rue square street way"

# Words indicating that a capitalised phrase names something other than a person, or is not a name at all.
NON_PII_WORDS = """
    and bank city college commons company copyright council das der die el foundation general group hospital inc
    institute international les licence license los ltd national new north of public school south state the this trust
    united university version
"""

# Context keywords that typically precede a value, by PII kind.
CUES = {
    ("email", "masked_email"): "contact correo courriel email mail reach write",
    ("ip",): "client host ip login",
    ("card",): "amex card carte karte kreditkarte mastercard tarjeta visa",
    (
        "phone",
        "local_phone",
    ): "call cell fax handy mobile móvil phone tel telefon telephone teléfono téléphone",
    ("national_id",): "insurance nino security ssn",
    ("account",): "account compte cuenta iban konto",
    ("birth_date",): "birth birthday born dob geboren nacida nacido né née",
    ("address",): "address adresse dirección live lives resides",
    (
        "name",
    ): "dear dr frau herr madame mme monsieur mr mrs ms name named patient prof señor señora signed sr sra",
}
POSSESSIVES = "her his mein meine mon my your"
TECHNICAL_CUES = "build invoice isbn licensed order release serial sku tracking version"


def format_check(span: Column) -> Column:
    """Vote on the result of checksum and range validation, for the kinds that have it."""
    return _vote(span.checked, ~span.checked)


def distinctive_layout(span: Column) -> Column:
    """Vote for distinctive formats: grouped phone, card and national ID numbers, and plain or obfuscated emails."""
    layout_pattern = r"\d{3}\)?[ .-]\d{3}[.-]\d{4}$|^\d{4}([ -]\d{4}){3}$|^\d{3}-\d\d-\d{4}$|[\[(]at[\])]|@.+\.[A-Za-z]{2,}$"
    return _vote(span.value.rlike(layout_pattern))


def monotony(span: Column) -> Column:
    """Vote against likely placeholders: a repeated word or a long run of the same digit."""
    return _vote(
        against=span.value.rlike(
            r"(?<!\p{L})(\p{L}++) \1(?!\p{L})|^\W*(\d)(?:\W*\2){8}"
        )
    )


def given_name(span: Column) -> Column:
    return _vote(
        (span.kind == "name")
        & _contains_any_word(substring_index(span.value, " ", 2), GIVEN_NAMES)
    )


def surname(span: Column) -> Column:
    return _vote(
        (span.kind == "name")
        & _contains_any_word(substring_index(span.value, " ", -1), SURNAMES)
    )


def street_word(span: Column) -> Column:
    is_street = _contains_any_word(span.value, STREET_WORDS)
    return _vote((span.kind == "address") & is_street, span.kind == "address")


def impersonal_word(span: Column) -> Column:
    return _vote(
        against=span.kind.isin("name", "address")
        & _contains_any_word(span.value, NON_PII_WORDS)
    )


def cue(span: Column) -> Column:
    """Vote for spans with a cue word for their kind. Dates and unknown names are too common to accept without one."""
    context = when(
        span.kind == "name", concat(_last_words(span, 2), lit(" "), span.value)
    ).otherwise(span.before)
    has_cue = coalesce(
        *(
            when(span.kind.isin(*kinds), _contains_any_word(context, words))
            for kinds, words in CUES.items()
        )
    )
    is_unknown_name = (span.kind == "name") & ~_contains_any_word(
        span.value, GIVEN_NAMES + SURNAMES
    )
    return _vote(has_cue, (span.kind == "birth_date") | is_unknown_name)


def possessive(span: Column) -> Column:
    return _vote(_contains_any_word(_last_words(span, 4), POSSESSIVES))


def technical_context(span: Column) -> Column:
    return _vote(against=_contains_any_word(_last_words(span, 3), TECHNICAL_CUES))


LABELERS: Mapping[str, Labeler] = {
    "regex.format_check": format_check,
    "regex.distinctive_layout": distinctive_layout,
    "regex.monotony": monotony,
    "gazetteer.given_name": given_name,
    "gazetteer.surname": surname,
    "gazetteer.street_word": street_word,
    "gazetteer.impersonal_word": impersonal_word,
    "context.cue": cue,
    "context.possessive": possessive,
    "context.technical": technical_context,
}


def lower_words(text: Column) -> Column:
    """Tokenize the text into lowercase runs of letters."""
    return regexp_extract_all(lower(text), lit(r"\p{L}+"), 0)


def _vote(in_favour: Column | bool = False, against: Column | bool = False) -> Column:
    return when(lit(in_favour), FOR).when(lit(against), AGAINST).otherwise(ABSTAIN)


def _contains_any_word(text: Column, words: str) -> Column:
    return arrays_overlap(lower_words(text), split(lit(" ".join(words.split())), " "))


def _last_words(span: Column, count: int) -> Column:
    return substring_index(rtrim(span.before), " ", -count)
