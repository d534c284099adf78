"""Stop words, whose frequency distinguishes prose from lists, menus and keyword spam."""

# The most common articles, pronouns, prepositions, conjunctions and auxiliaries in each language.
_STOP_WORDS_BY_LANGUAGE = {
    "English": "a an and are as at be but by for from had has have he in is it not of on or she "
    "that the they this to was we were which will with you",
    "French": "au avec ce dans de des du elle en est et il la le les ne nous par pas pour que qui "
    "se sur un une",
    "German": "als auch auf das dem den der des die ein eine einen es für im in ist mit nicht "
    "sich sie und von zu",
    "Spanish": "al como con de del el en es la las lo los no para por que se su un una y",
}

STOP_WORDS = frozenset(" ".join(_STOP_WORDS_BY_LANGUAGE.values()).split())
