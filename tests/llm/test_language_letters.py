from gaugeline.llm.language import UNKNOWN, add_languages, learn_languages


def test_signs_that_are_no_letters_have_no_language(spark):
    """Made-up documents: number signs alone give no language, and beside a word they change nothing."""
    known = [(i, t, lang) for i, (t, lang) in enumerate([("the cat and the dog", "en"), ("der hund und die katze", "de")] * 20)]
    model = learn_languages(spark.createDataFrame(known, "doc_id long, text string, lang string"))
    texts = ["½ ² ① Ⅷ", "12 _ .", "²½", None, "der hund", "der hund²", "the dog"]
    found = add_languages(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), model).collect()
    languages = {r.doc_id: r.lang_pred for r in found}
    assert [languages[i] for i in range(7)] == [UNKNOWN] * 4 + ["de", "de", "en"]
