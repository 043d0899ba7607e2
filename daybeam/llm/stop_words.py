"""Stop words for the languages that main-text extraction supports by default."""

_STOP_WORDS_BY_LANGUAGE = {
    "en": """a about after all an and are as at be been but by can for from had has have he her his
        i if in is it its not of on or she so than that the their there they this to was we were
        when which who will with would you""",
    "de": """aber als am an auch auf aus bei das dass dem den der des die ein eine einem einen einer
        er es für hat ich im in ist mit nach nicht noch oder sich sie sind um und von war wie wird
        zu zum zur""",
    "fr": """à au aux avec ce ces dans de des du elle en est et il ils je la le les mais ne nous on
        ont ou par pas plus pour que qui sa se ses son sont sur un une vous""",
    "es": """a al como con de del el en es esta este fue ha la las le lo los más no o para pero por
        que se si sin son su sus un una y ya""",
}

STOP_WORDS = frozenset(
    word for words in _STOP_WORDS_BY_LANGUAGE.values() for word in words.split()
)
