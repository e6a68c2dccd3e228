"""Benchmark items found in documents, on questions made up for these tests."""

from adoption_mart.llm.decontaminate import benchmark_matches

QUESTION = ("A farmer has 12 sheep and buys 30 more. Later the farmer sells 12 sheep to a friend in town. "
            "How many sheep are left on the farm after that day?")
FILLER = "Some words that stand before the question and mean nothing. "


def matches(spark, texts, items):
    docs = spark.createDataFrame([(i, text, "x") for i, text in enumerate(texts)], "doc_id long, text string, item_id string")
    bench = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    return {(r.doc_id, r.item_id): round(r.similarity, 2) for r in benchmark_matches(docs, bench).collect()}


def test_exact_reparameterised_and_inconsistent(spark):
    other_values = QUESTION.replace("12", "7,500").replace("30", "4")
    # The item's 12 occurs twice; here its two places hold different values.
    mixed_values = QUESTION.replace("12", "5", 1).replace("12", "6")
    unrelated = "Nothing in this text repeats the question, though it has 12 and 30 and sheep and a farm in it."
    got = matches(spark, [FILLER + QUESTION, FILLER + other_values + " " + FILLER, mixed_values, unrelated,
                          QUESTION.lower(), QUESTION[:60]], [QUESTION])
    assert got == {(0, 0): 1.0, (1, 0): 1.0, (4, 0): 1.0}


def test_odd_rows(spark):
    texts = [None, "", "  ", "Two words", "two words and a few others follow", QUESTION, QUESTION]
    got = matches(spark, texts, [None, "", "two words", QUESTION])
    assert got == {(3, 2): 1.0, (4, 2): 1.0, (5, 3): 1.0, (6, 3): 1.0}
    assert matches(spark, [], [QUESTION]) == {}
    assert matches(spark, [QUESTION], []) == {}


def test_names_and_units(spark):
    item = "On Monday morning Alice and her brother walked 5 km to the old mill near the river before noon."
    copy = "On Monday morning Robert and her brother walked 8 miles to the old mill near the river before noon."
    assert matches(spark, [copy], [item]) == {(0, 0): 1.0}


def test_names_at_the_start_of_sentences_and_lines(spark):
    item = "Tom has 3 apples. Tom buys 5 more. How many apples does Tom have now?"
    texts = [item.replace("Tom", "Ann"), item.lower(), item.replace(" Tom", "\nTom")]
    assert matches(spark, texts, [item]) == {(0, 0): 1.0, (1, 0): 1.0, (2, 0): 1.0}


def test_sentence_start_replaced_once(spark):
    # "The" starts two sentences; only one of them is changed, and the name everywhere.
    item = ("The old baker Maria fills 12 trays with rolls every morning before the shop opens to the people of the town. "
            "The last tray always goes to the school near the river where her two young sons eat with all the others.")
    copy = item.replace("Maria", "Paula").replace("The last", "One last").replace("12", "15")
    assert matches(spark, [copy], [item]).keys() == {(0, 0)}


def test_one_of_two_equal_values_changed(spark):
    item = ("the bakery sells 40 rolls on the first day of the market and keeps the rest of them for the school near the "
            "old bridge where many children wait for breakfast before their lessons begin and then walk home along the "
            "river with their parents while the baker cleans his oven and prepares another 40 loaves for the evening crowd")
    assert matches(spark, [item.replace("40", "55", 1)], [item]).keys() == {(0, 0)}


def test_other_sentences_with_the_same_small_words(spark):
    item = "Als der Koch in die Stadt kam, war das Haus offen und der Hund stand in der Tür."
    other = "Als der Lehrer in die Schule kam, war das Fenster offen und der Tisch stand in der Ecke."
    assert matches(spark, [other, FILLER + item], [item]) == {(1, 0): 1.0}


def test_short_items_inside_longer_texts(spark):
    texts = [FILLER + "What is photosynthesis? It feeds plants.", "What is a plant?", "Yes, that is it.", "yes"]
    assert matches(spark, texts, ["What is photosynthesis?", "Yes"]) == {(0, 0): 1.0, (3, 1): 1.0}


def test_names_of_several_words(spark):
    item = "Then Mary Smith gives 5 of her 12 apples to John Brown. How many apples does Mary Smith have left?"
    copy = item.replace("Mary Smith", "Ann").replace("John Brown", "Bob").replace("12", "20")
    assert matches(spark, [copy], [item]) == {(0, 0): 1.0}


def test_verbatim_passages_equal_a_plain_search(spark):
    """Every item that stands word for word in a text is found, in four languages and at any place."""
    items = ["The river was wide and the old bridge had 3 arches of grey stone.", "Where is the key?",
             "Der Bäcker öffnet um 6 Uhr, und die Kinder warten vor der Tür.", "Wie alt ist Anna?",
             "La maison près du port a 4 fenêtres et une porte bleue.", "Où est Paul?",
             "El niño come 2 manzanas y la niña bebe un vaso de agua fría.", "¿Dónde está Madrid?"]
    texts = [f"{FILLER * (i % 3)}{a} {b.upper() if i % 2 else b}" for i, a in enumerate(items) for b in items[:i:2]]
    bare = lambda text: " " + " ".join("".join(c if c.isalnum() else " " for c in text.lower()).split()) + " "
    want = {(i, j) for i, text in enumerate(texts) for j, item in enumerate(items) if bare(item) in bare(text)}
    assert matches(spark, texts, items).keys() == want
