"""Column functions for image structs. Transformations return null for invalid images."""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BinaryType,
    DataType,
    IntegerType,
    LongType,
    StructField,
    StructType,
)
from pyspark.sql.pandas.types import to_arrow_type

from framelake import schemas
from framelake.functions import pixels
from framelake.functions.arrow import binary_rows, vectorized_udf
from framelake.functions.columns import column_of

CHANNEL_COUNTS = (1, 3, 4)
THUMBNAIL_SIDE = 16

# Images are stacked up to this many pixels, which keeps NumPy's temporary arrays in CPU cache.
STACK_PIXELS = 1 << 16

_PLANES = StructType([StructField(f"{name}_plane", BinaryType()) for name in "hsv"])
_MASK = (
    StructType()
    .add("mean_gray", IntegerType())
    .add("n_ones", LongType())
    .add("cells", BinaryType())
)


def has_valid_shape(image: str = "image") -> Column:
    """Check image metadata for a positive size and 1, 3 or 4 channels, without reading pixels."""
    return F.expr(
        f"{image}.width > 0 AND {image}.height > 0 AND {image}.nchannels IN {CHANNEL_COUNTS}"
    )


def is_valid_image(image: str = "image") -> Column:
    """Check that an image has a valid shape and a matching data length. Never returns null."""
    n_bytes = f"double({image}.width) * {image}.height * {image}.nchannels"
    return F.coalesce(
        has_valid_shape(image) & F.expr(f"length({image}.data) = {n_bytes}"),
        F.lit(False),
    )


def image_error(image: str = "image") -> Column:
    """Return the validation error, ``no_image`` or ``bad_image``, or null for a valid image."""
    return F.when(F.isnull(image), "no_image").when(~is_valid_image(image), "bad_image")


def bgr_image(width: Column | str, height: Column | str, data: Column | str) -> Column:
    """Build an image struct from row-major BGR bytes."""
    return F.struct(
        F.lit(None).cast("string").alias("origin"),
        column_of(height).alias("height"),
        column_of(width).alias("width"),
        F.lit(3).alias("nchannels"),
        F.lit(schemas.BGR_MODE).alias("mode"),
        column_of(data).alias("data"),
    )


def _stack_by_shape(
    dims: Sequence[pa.Array], data: pa.Array
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield (row indices, stack) for the valid images, grouped by height, width and channels."""
    shapes = np.column_stack([dim.fill_null(0).to_numpy() for dim in dims])
    lengths = pc.binary_length(data).fill_null(0).to_numpy()
    valid_mask = (shapes > 0).all(axis=1) & np.isin(shapes[:, 2], CHANNEL_COUNTS)
    valid_mask &= shapes.prod(axis=1, dtype=np.float64) == lengths
    sorted_indices = np.lexsort(shapes.T)
    sorted_indices = sorted_indices[valid_mask[sorted_indices]]
    if not len(sorted_indices):
        return
    boundaries = np.flatnonzero(np.diff(shapes[sorted_indices], axis=0).any(axis=1)) + 1
    for indices in np.split(sorted_indices, boundaries):
        shape = shapes[indices[0]]
        buffer = data.take(indices).buffers()[2]
        stack = np.frombuffer(buffer, np.uint8, len(indices) * shape.prod()).reshape(
            -1, *shape
        )
        step = max(1, STACK_PIXELS // shape[:2].prod())
        for start in range(0, len(indices), step):
            yield indices[start : start + step], stack[start : start + step]


def map_images(
    image: Column | str, func: Callable[[np.ndarray], pa.Array], return_type: DataType
) -> Column:
    """Apply ``func`` to an image column. It takes a stack and must return one value per image."""
    empty_array = pa.array([], to_arrow_type(return_type))

    def from_pixels(*fields: pa.Array) -> pa.Array:
        *dims, data = fields
        indices = np.full(len(data), -1)
        results, offset = [], 0
        for row_indices, stack in _stack_by_shape(dims, data):
            results.append(func(stack))
            indices[row_indices] = np.arange(offset, offset + len(row_indices))
            offset += len(row_indices)
        return pa.concat_arrays(results or [empty_array]).take(
            pa.array(indices, mask=indices < 0)
        )

    fields = map(column_of(image).getField, ("height", "width", "nchannels", "data"))
    return vectorized_udf(from_pixels, return_type)(*fields)


def hsv_planes(image: Column | str = "image") -> Column:
    """Return a struct of 8-bit hue (0-179), saturation and value planes, dropping alpha."""

    def compute(stack):
        return pa.StructArray.from_arrays(
            list(map(binary_rows, pixels.hsv(stack))), _PLANES.names
        )

    return map_images(image, compute, _PLANES)


def thumbnail(
    image: Column | str = "image",
    width: int = THUMBNAIL_SIDE,
    height: int = THUMBNAIL_SIDE,
) -> Column:
    """Return the BGR bytes of an image composited over black and resized by area averaging."""
    return map_images(
        image,
        lambda stack: binary_rows(pixels.resize(stack, width, height)),
        BinaryType(),
    )


def grayscale(image: Column | str = "image") -> Column:
    """Composite over black and convert to linear-light grayscale, one byte per pixel."""
    return map_images(
        image, lambda stack: binary_rows(pixels.to_grayscale(stack)), BinaryType()
    )


def brightness_mask(image: Column | str = "image") -> Column:
    """Return a struct of the mean gray level, a byte mask of pixels at or above it, and its sum."""

    def compute(stack):
        means, mask = pixels.threshold_at_mean(pixels.to_grayscale(stack))
        fields = [means.astype(np.int32), mask.sum(axis=1), binary_rows(mask)]
        return pa.StructArray.from_arrays(fields, _MASK.names)

    return map_images(image, compute, _MASK)
