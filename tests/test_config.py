import json

import pytest

from chartlake import load_config


def test_config_file_and_overrides_replace_only_specified_keys(tmp_path):
    path = tmp_path / "settings.json"
    silver_overrides = {"patient": {"columns": {"valid_to": "till"}}}
    settings = {"paging": {"max_pages": 9}, "silver": silver_overrides}
    path.write_text(json.dumps(settings))
    config = load_config(path, paging={"page_size": 7})
    assert (config.paging.page_size, config.paging.max_pages) == (7, 9)
    assert config.silver["patient"].columns.valid_to == "till"
    assert config.silver["patient"].tracked == load_config().silver["patient"].tracked


@pytest.mark.parametrize(
    "settings",
    [
        {"schema": "lake; DROP SCHEMA other"},
        {"resources": ["Device"]},
        {"resources": []},
        {"paging": {"page_size": 0}},
        {"silver": {"patient": {"keys": []}}},
        {"silver": {"patient": {"tracked": []}}},
    ],
)
def test_rejects_invalid_settings(settings):
    with pytest.raises(ValueError):
        load_config(**settings)


def test_rejects_unknown_config_key():
    with pytest.raises(TypeError, match="shema"):
        load_config(shema="lake")
