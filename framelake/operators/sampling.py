"""Downsample deduplicated frames to about one per second, as input to the searches."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from framelake.operators.frames import FRAME_KEY, FRAME_TIME_KEY, deduplicate_frames
from framelake.operators.joins import bloom_prefilter
from framelake.operators.ordered import first_per_key
from framelake.operators.slots import SLOT_KEY, SLOT_US, slot_start
from framelake.storage.scratch import materialize

STEP_US = 1_000_000


def sample_frames(
    deduplicated_frames: DataFrame,
    videos: DataFrame,
    step_us: int = STEP_US,
    slot_us: int = SLOT_US,
) -> DataFrame:
    """Sample each slot's first frame, then each frame at least ``step_us`` after the last sample.

    Samples therefore drift rather than follow a fixed grid, and restart in every slot of a
    catalogued video. Each sample has its slot key, ``sample_no``, ``ts_us`` and ``frame_no``.

    Each sample depends on the previous one, which no window function can express, so each slot's
    timestamps are collected and folded. They are distinct, so the slot length bounds the array size.
    """
    sorted_frames = F.sort_array(F.collect_list(F.struct("ts_us", "frame_no"))).alias(
        "moments"
    )
    slots = deduplicated_frames.groupBy(
        "video_id", slot_start(slot_us).alias("start_us")
    ).agg(sorted_frames)
    with_duration = slots.join(videos.select("video_id", "duration_us"), "video_id")
    return (
        with_duration.filter("start_us < duration_us")
        .selectExpr(
            *SLOT_KEY, f"posexplode({slot_samples_sql(step_us)}) AS (sample_no, sample)"
        )
        .select(*SLOT_KEY, "sample_no", "sample.*")
    )


def slot_samples_sql(step_us: int = STEP_US) -> str:
    """Return SQL that samples a slot's ``moments``, an array of structs sorted by ``ts_us``."""
    step_elapsed = f"moment.ts_us - element_at(taken, -1).ts_us >= {max(step_us, 1):d}L"
    return f"""aggregate(moments, slice(moments, 1, 1),
        (taken, moment) -> if({step_elapsed}, concat(taken, array(moment)), taken))"""


def extract_sample_features(
    frames: DataFrame,
    videos: DataFrame,
    step_us: int = STEP_US,
    slot_us: int = SLOT_US,
    **features: Column,
) -> DataFrame:
    """Sample decoded frames with ``sample_frames`` and compute ``features`` from each ``image``.

    The first scan selects samples by timestamp and byte length. The second computes their features
    in the task that reads them, so no pixels are shuffled and no skipped frame reaches Python.
    """
    samples = materialize(
        sample_frames(deduplicate_frames(frames), videos, step_us, slot_us)
    )
    feature_cols = [feature.alias(name) for name, feature in features.items()]
    frame_features = first_per_key(
        bloom_prefilter(frames, samples, FRAME_KEY).select(*FRAME_KEY, *feature_cols),
        FRAME_KEY,
        FRAME_KEY,
    )
    output_cols = *FRAME_TIME_KEY, "frame_no", *features, "start_us", "sample_no"
    return frame_features.join(samples.hint("merge"), FRAME_KEY).select(*output_cols)
