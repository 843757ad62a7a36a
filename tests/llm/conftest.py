import pytest



@pytest.fixture()
def documents(spark):
    """Made-up documents, odd ones included; ``lang`` is null for some."""
    plain = " ".join(f"word{i}" for i in range(60))
    rows = [
        (1, plain, "en"), (2, plain, "en"), (3, plain.replace("word30", "other"), "en"), (4, None, None), (5, "", "en"),
        (6, "one two", None), (7, "x" * 900, "en"), (8, "a b " * 400, "de"), (9, "Überall élan 北京 🎉\n\n \t\nmenu", "de"),
        *((20 + i, f"menu\ntext {i} of its own\n MENU ", "en") for i in range(12)),
    ]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string")
