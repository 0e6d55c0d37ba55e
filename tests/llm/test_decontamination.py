import random

from matchlake.llm.decontamination import benchmark_leaks
from tests.llm.conftest import sentence

QUESTION = ("A farmer named Tom has 12 apples and sells 5 km of rope to Anna . If Tom gives 12 more apples to "
            "his friend Anna , how many apples are left in the basket of the farmer at the end of the day ?")


def leaks(spark, docs_of, texts, items):
    table = spark.createDataFrame(list(enumerate(items)), "item_id int, text string")
    return sorted((r["doc_id"], r["item_id"]) for r in benchmark_leaks(docs_of(texts), table).collect())


def test_items_of_one_template_with_other_repeats(spark, docs_of):
    items = [f"the basket on the table holds 5 apples and {n} pears before the children come home" for n in (5, 7)]
    # Two values of an item may both become one, so the first text is also the second item.
    assert leaks(spark, docs_of, items, items) == [(0, 0), (0, 1), (1, 1)]


def test_short_items_and_items_of_numbers(spark, docs_of):
    items = ["What is the capital of France?", "What is the capital of Spain?",
             "Sort 12, 7, 45, 3, 88, 21, 9, 64, 30, 5 in ascending order.", "Sort 1, 2, 45, 3, 88, 21, 9, 64, 30, 6 in ascending order."]
    texts = [f"some words before. {item} And some after" for item in items] + ["What is the capital of Peru? 12, 7, 45, 3"]
    # The two lists have one template, so they are one question under the first id.
    assert leaks(spark, docs_of, texts, items) == [(0, 0), (1, 1), (2, 2), (3, 2)]


def test_names_that_start_sentences_or_have_more_words(spark, docs_of):
    words = sentence(random.Random(9), 40).split()
    items = ["Tom has 12 apples. Anna gives Tom 5 pears. Ben eats 3 plums. How many are left?",
             "the train from Paris takes the tourists to Rome before Paris sees the sun and Rome goes to sleep", " ".join(words)]
    texts = ["Max has 4 apples. Eva gives Max 9 pears. Leo eats 2 plums. How many are left?",
             "the train from New York takes the tourists to New Jersey before New York sees the sun and New Jersey goes to sleep",
             " ".join([*words[:13], "more", *words[13:26], "more", *words[26:]]), "Question " + items[0]]
    assert leaks(spark, docs_of, texts, items) == [(0, 0), (1, 1), (2, 2), (3, 0)]


def test_copies_and_new_values(spark, docs_of, odd_docs):
    noise = [sentence(random.Random(i), 80) for i in range(4)]
    other = QUESTION.replace("Tom", "Max").replace("12", "30").replace("Anna", "Eva")
    mixed = QUESTION.replace("12 apples", "7 apples", 1).replace("Tom has", "Max has").replace("Anna ,", "Eva ,")
    texts = [f"{noise[0]} {QUESTION} {noise[1]}", f"{noise[1]}. {other}", f"{noise[2]}. {mixed}", noise[3], QUESTION.upper()[:0]]
    items = spark.createDataFrame([(7, QUESTION), (8, QUESTION), (9, None), (10, "too short"), (11, "")], "item_id long, text string")
    for limit in (0, 1_000_000):  # joined by a shuffle, and with the windows sent to every task
        got = benchmark_leaks(docs_of(texts), items, broadcast_rows=limit).collect()
        assert sorted((r["doc_id"], r["item_id"]) for r in got) == [(0, 7), (1, 7)]
    repeated = benchmark_leaks(docs_of([QUESTION] * 3, [1, 1, None]), items)
    assert sorted((r["doc_id"] or 0) for r in repeated.collect()) == [0, 1]
    assert benchmark_leaks(odd_docs, items).count() == 0
    assert benchmark_leaks(odd_docs.limit(0), items.limit(0)).count() == 0


def test_spelled_out_units_in_singular_and_plural(spark, docs_of):
    item = ("A truck drives 12 miles in 3 hours and rests for 2 hours before the driver takes it back to the old "
            "garage behind the hill. How many miles does the truck drive?")
    changed = ("A truck drives 20 kilometers in 1 hour and rests for 4 hours before the driver takes it back to the old "
               "garage behind the hill. How many kilometers does the truck drive?")
    mixed = changed.replace("many kilometers", "many pounds")  # one unit became two
    assert leaks(spark, docs_of, [changed, mixed.replace("drives 20", "drives 7")], [item]) == [(0, 0)]


def test_other_documents_do_not_matter(spark, docs_of):
    item = "Rivers carry 12 boats to Lima. Markets open when 5 bells ring. Bakers sell 3 loaves to Lima. How many loaves?"
    text = "Rivers carry 7 boats to Oslo. Markets open when 2 bells ring. Bakers sell 9 loaves to Oslo. How many loaves?"
    others = ["rivers markets bakers carry boats and loaves"] * 40
    alone = benchmark_leaks(docs_of([text]), spark.createDataFrame([(0, item)], "item_id int, text string")).collect()
    beside = benchmark_leaks(docs_of([text, *others]), spark.createDataFrame([(0, item)], "item_id int, text string")).collect()
    assert len(alone) == 1 and alone == beside
