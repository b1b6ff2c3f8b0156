"""Tests for the frame-level acoustic model, using audio synthesized from its speech units."""

import numpy as np
import pytest

from gavelworks.learning.acoustic import recognize_speech
from gavelworks.sources.speech import SpeechOptions
from gavelworks.sources.tables import MEDIA_AUDIO, SPEECH_MODEL
from tests.support import collect_tuples

# Each unit weights a single sample of a frame. "we" and "oui" share the same waveform.
SPEECH_UNITS = [
    ("", "", 0),
    (".", "", 1),
    (",", "", 2),
    ("we", "en", 3),
    ("oui", "fr", 3),
]
SPEECH_UNITS += [("roll call", "en", 4), ("été", "fr", 5), ("quorum", "", 6)]
TOKEN_WAVEFORMS = {
    token: 100 * np.eye(32, dtype=np.int8)[sample] for token, _, sample in SPEECH_UNITS
}


def synthesize_audio(*tokens):
    return b"".join(TOKEN_WAVEFORMS[token].tobytes() * 3 for token in tokens)


@pytest.fixture(scope="module")
def model(frame):
    rows = [
        (n, *unit[:2], 0, TOKEN_WAVEFORMS[unit[0]].tolist())
        for n, unit in enumerate(SPEECH_UNITS)
    ]
    return frame(SPEECH_MODEL, rows[::-1])


@pytest.fixture
def hear(frame, model):
    def transcribe(*recordings, **kwargs):
        audio = frame(
            MEDIA_AUDIO,
            [(n, f"{n:03}", samples) for n, samples in enumerate(recordings)],
        )
        return [
            row[1:] for row in collect_tuples(recognize_speech(audio, model, **kwargs))
        ]

    return transcribe


def test_collapses_repeated_frames_and_applies_speech_options(hear):
    audio = synthesize_audio("oui", ",", "été", "", "été", ".", "quorum", ".") + b"\x7f"
    assert hear(audio) == [(24, "We, été été. Quorum.", "fr")]
    assert (
        hear(audio, options=SpeechOptions(smart_format=False))[0][1]
        == "we, été été. quorum."
    )
    plain_options = SpeechOptions(punctuate=False, detect_language=False)
    assert hear(audio, options=plain_options) == [(24, "We été été Quorum", "en")]


def test_handles_consecutive_punctuation_language_ties_and_incomplete_frames(hear):
    assert hear(synthesize_audio(",", "été", ".", ",", "roll call"), b"", b"short") == [
        (15, ", été., roll call", "en"),
        (0, "", "en"),
        (0, "", "en"),
    ]


def test_transcripts_are_independent_of_chunk_and_model_block_size(hear):
    rng = np.random.default_rng(1)
    noise = [rng.integers(-1, 2, 37 * n, np.int8).tobytes() for n in range(30)]
    recordings = [*noise, synthesize_audio(*rng.choice(list(TOKEN_WAVEFORMS), 200))]
    expected = hear(*recordings)
    assert hear(*recordings, chunk_frames=2) == expected
    assert hear(*recordings, chunk_frames=7, units_per_block=2) == expected


def test_long_recording_is_fully_transcribed_across_tasks(hear, event_log):
    audio = synthesize_audio("we", "roll call") * 30_000
    with event_log() as events:
        transcripts = hear(audio, options=SpeechOptions(smart_format=False))
    assert transcripts == [(180_000, " ".join(["we roll call"] * 30_000), "en")]
    assert (
        sum(
            task["Shuffle Read Metrics"]["Total Records Read"] > 0
            for task in events.tasks
        )
        > 5
    )


def test_short_recordings_are_shuffled_as_text(frame, model, event_log):
    def transcribe_and_measure_shuffle(rows):
        with event_log() as events:
            result = collect_tuples(recognize_speech(frame(MEDIA_AUDIO, rows), model))
        return result, sum(
            x["Shuffle Write Metrics"]["Shuffle Bytes Written"] for x in events.tasks
        )

    rng = np.random.default_rng(2)
    noise = [
        (n, f"{n}", rng.integers(-99, 99, 32 * 1000, np.int8).tobytes())
        for n in range(20)
    ]
    transcripts, text_shuffle_bytes = transcribe_and_measure_shuffle(noise)
    # A second row per key, even with null audio, forces all units to be shuffled for merging.
    merged, unit_shuffle_bytes = transcribe_and_measure_shuffle(
        [*noise, *((n + 20, key) for n, key, _ in noise)]
    )
    assert transcripts == merged
    assert text_shuffle_bytes < unit_shuffle_bytes / 2


def test_merges_recordings_with_duplicate_or_null_keys(frame, model):
    duplicates = [("twice", synthesize_audio("we", "quorum", "we"))] * 2
    same_key_rows = [
        ("two", synthesize_audio("été")),
        ("two", synthesize_audio("we")),
        ("two", None),
    ]
    null_key_rows = [
        (None, synthesize_audio("quorum")),
        (None, synthesize_audio("quorum", ".")),
    ]
    recordings = [
        *duplicates,
        *same_key_rows,
        *null_key_rows,
        ("one", synthesize_audio("été")),
        ("mute", None),
    ]
    audio = frame(
        MEDIA_AUDIO, [(n, *recording) for n, recording in enumerate(recordings)]
    )
    assert collect_tuples(recognize_speech(audio, model)) == [
        (None, 9, "Quorum.", "en"),
        ("one", 3, "Été", "fr"),
        ("twice", 18, "We quorum we quorum we", "en"),
        ("two", 6, "We été", "en"),
    ]
    assert collect_tuples(recognize_speech(audio.limit(0), model)) == []
