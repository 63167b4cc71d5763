import pyarrow as pa
import pytest

from quayside.llm.language.identify import TrainingConfig, train
from quayside.llm.model_files import load_language_model, load_tagger, save_model
from quayside.llm.pii.field import RandomField
from quayside.llm.pii.tagging import Tagger, default_tagger

# The languages and the person's name are fictional.
TEXTS = pa.array(
    ["kalo mika", "καλο μικα", "кало", "", "Dear Ms Orvath, thanks. Orvath agreed."]
)


@pytest.mark.parametrize("samples", [{}, {"ka": "kalo mi loka", "el": "καλο μι λοκα"}])
def test_language_model_round_trip_preserves_predictions(spark, tmp_path, samples):
    model = train(samples, TrainingConfig(steps=5))
    path = str(tmp_path / "languages.json")
    save_model(spark, model, path)
    assert load_language_model(spark, path).predict(TEXTS) == model.predict(TEXTS)
    with pytest.raises(FileExistsError):
        save_model(spark, model, path)


def test_tagger_round_trip_preserves_spans(spark, tmp_path):
    path = str(tmp_path / "tagger.json")
    save_model(spark, default_tagger(), path)
    spans = load_tagger(spark, path).spans(TEXTS)
    assert spans == default_tagger().spans(TEXTS) and len(spans.flatten())


def test_load_tagger_rejects_incompatible_features(spark, tmp_path):
    path = str(tmp_path / "tagger.json")
    save_model(spark, Tagger(RandomField.untrained(2, 3, 4)), path)
    with pytest.raises(ValueError, match="other features"):
        load_tagger(spark, path)
