"""Jobs that train and evaluate models on library data and manual labels."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from framelake.functions.hashes import HEAVY_EDIT_DISTANCE
from framelake.functions.histograms import colour_profile, histogram, meets_threshold
from framelake.functions.images import is_valid_image
from framelake.learning.evidence import build_cut_features, build_pair_features
from framelake.learning.moods import N_CLUSTERS, centres_to_table, fit_clusters
from framelake.learning.projection import N_COMPONENTS, ColourProjection
from framelake.learning.scenes import SceneTagger, normalize_label
from framelake.learning.verdicts import (
    BinaryClassifier,
    is_held_out,
    evaluate_predictions,
    threshold_curve,
)
from framelake.operators.fingerprints import compare_images
from framelake.operators.frames import FRAME_KEY
from framelake.operators.sampling import extract_sample_features
from framelake.operators.shots import SAME_SHOT_THRESHOLD
from framelake.sources.library import Library
from framelake.storage.runs import new_run
from framelake.storage.scratch import materialize


def calibrate_match_threshold(spark: SparkSession, library: str) -> DataFrame:
    """Evaluate every hash distance as a match threshold against the ``same_picture`` labels."""
    tables = Library(spark, library)
    labelled_pairs = tables["image_pairs"].filter("same_picture IS NOT NULL")
    return threshold_curve(
        compare_images(labelled_pairs, tables["images"]), "same_picture"
    )


def learn_pair_matcher(
    spark: SparkSession, library: str, out: str | None = None
) -> DataFrame:
    """Train an image match classifier on hash and colour features, and score every pair.

    Writes the ``model`` and a ``report`` comparing it with a hash distance baseline.
    """
    tables = Library(spark, library)
    pairs = materialize(build_pair_features(tables["image_pairs"], tables["images"]))
    has_label = F.isnotnull("same_picture")
    held_out = is_held_out("pair_id")
    model = BinaryClassifier.fit(pairs.filter(has_label & ~held_out), "same_picture")
    predictions = model.judge(pairs, "is_same")
    prediction_cols = {
        "model": F.col("is_same"),
        "rule": F.col("distance") <= HEAVY_EDIT_DISTANCE,
    }
    with new_run(spark, out) as run:
        report = evaluate_predictions(
            predictions.filter(has_label & held_out), "same_picture", **prediction_cols
        )
        run.write_alongside("report", report)
        model.save(run.path("model"))
    return predictions.select("pair_id", "probability", "is_same")


def learn_cut_detector(
    spark: SparkSession, library: str, out: str | None = None
) -> DataFrame:
    """Train a shot boundary classifier on editors' labels, and score every frame.

    Writes the ``model`` and a ``report`` comparing it with a colour similarity baseline.
    """
    tables = Library(spark, library)
    frames = materialize(build_cut_features(tables["frames"]))
    labels = tables["cut_labels"].selectExpr(*FRAME_KEY, "is_cut AS verdict").dropna()
    held_out = is_held_out("frame_no")
    model = BinaryClassifier.fit(
        frames.join(labels.filter(~held_out), FRAME_KEY), "verdict"
    )
    test_predictions = model.judge(
        frames.join(labels.filter(held_out), FRAME_KEY), "is_cut"
    )
    prediction_cols = {
        "model": F.col("is_cut"),
        "rule": ~meets_threshold(SAME_SHOT_THRESHOLD),
    }
    with new_run(spark, out) as run:
        run.write_alongside(
            "report",
            evaluate_predictions(test_predictions, "verdict", **prediction_cols),
        )
        model.save(run.path("model"))
    return model.judge(frames, "is_cut").drop("similarity")


def learn_scene_tags(
    spark: SparkSession, library: str, out: str | None = None
) -> DataFrame:
    """Train a scene classifier on manual labels, and tag every image.

    Writes the ``model`` and a ``report`` of its accuracy on the held-out labels.
    """
    images = Library(spark, library)["images"].filter(is_valid_image())
    label = normalize_label("scene_label")
    profile = colour_profile(histogram())
    images = materialize(
        images.select("image_id", label.alias("label"), profile.alias("profile"))
    )
    has_label = F.isnotnull("label")
    held_out = is_held_out("image_id")
    tagger = SceneTagger.fit(images.filter(has_label & ~held_out))
    report = tagger.tag(images.filter(has_label & held_out)).selectExpr(
        "count(*) AS n_held_out",
        "try_divide(count_if(tag = label), count(*)) AS accuracy",
    )
    with new_run(spark, out) as run:
        run.write_alongside("report", report)
        tagger.save(run.path("model"))
    return tagger.tag(images)


def cluster_samples_by_colour(
    spark: SparkSession,
    library: str,
    out: str | None = None,
    *,
    n_moods: int = N_CLUSTERS
) -> DataFrame:
    """Cluster all sampled frames by colour profile, for browsing without a query image.

    Writes the ``centres`` table, used by ``learning.moods.assign_clusters`` to assign new frames.
    """
    tables = Library(spark, library)
    samples = extract_sample_features(
        tables["frames"], tables["videos"], histogram=histogram()
    )
    profiles = materialize(
        samples.select("video_id", "ts_us", colour_profile().alias("profile"))
    )
    assignments, centres = fit_clusters(profiles, n_moods)
    with new_run(spark, out) as run:
        run.write("centres", centres_to_table(spark, centres))
    return assignments.drop("profile")


def project_histograms(
    spark: SparkSession,
    library: str,
    out: str | None = None,
    *,
    n_components: int = N_COMPONENTS
) -> DataFrame:
    """Fit a low-dimensional projection of the histograms and return each image's coordinates.

    Writes the ``projection`` table, which can be loaded with ``ColourProjection.from_table``.
    """
    images = Library(spark, library)["images"].filter(is_valid_image())
    images = materialize(images.select("image_id", histogram().alias("histogram")))
    projection = ColourProjection.fit(images, n_components)
    with new_run(spark, out) as run:
        run.write("projection", projection.to_table(spark))
    projected = images.select("image_id", projection.coordinates().alias("coordinates"))
    return projected.selectExpr("image_id", "posexplode(coordinates)").selectExpr(
        "image_id", "pos + 1 AS component", "col AS coordinate"
    )
