import json

import pytest
from tracklift.llm.language_id import fit_language_model
from tracklift.llm.quality import fit_quality_model
from tracklift.llm.saved_models import load_model, save_model
from tracklift.llm.toxicity import ToxicityModel, fit_toxicity_model

FIT_FUNCTIONS = {
    "language": lambda docs, labels: fit_language_model(docs, steps=5),
    "toxicity": fit_toxicity_model,
    "quality": fit_quality_model,
    "quality_without_labels": lambda docs, labels: fit_quality_model(
        docs, labels.limit(0)
    ),
}


def test_saved_lexicon_is_never_overwritten_and_edited_copy_loads(
    spark, documents_of, tmp_path
):
    path = tmp_path / "lexicon.json"
    edited_path = tmp_path / "edited.json"
    save_model(spark, ToxicityModel(), str(path))
    model_data = json.loads(path.read_text())
    # The insult is synthetic test data.
    model_data["weights"]["turnip head"] = 6.0
    edited_path.write_text(json.dumps(model_data))

    with pytest.raises(FileExistsError):
        save_model(spark, ToxicityModel(), str(path))
    assert (
        load_model(spark, str(edited_path))
        .predict(documents_of(["You TURN1P head"]))
        .first()
        .score
        > 0.5
    )


@pytest.mark.parametrize(
    "content", [{"weights": {}}, {"$class": "Popen", "args": []}, []]
)
def test_load_model_rejects_file_without_classifier(spark, tmp_path, content):
    (tmp_path / "other.json").write_text(json.dumps(content))

    with pytest.raises(ValueError, match="classifier"):
        load_model(spark, str(tmp_path / "other.json"))
