"""Column names of the vehicle tables and of the fitted model."""

from __future__ import annotations

# Label and features of the MPG model, in the order the assembler packs them.
LABEL = "MPG"
FEATURES = ["Cylinders", "Engine_Disp", "Horsepower", "Weight", "Accelerate", "Year"]
CATEGORY = "Origin"

# The nine content columns of a specification row, in table order.
CONTENT = ["MPG", "Cylinders", "Engine_Disp", "Horsepower", "Weight", "Accelerate", "Year", "Origin", "car_name"]

# Load metadata carried by raw specification rows.
LOAD_COLUMNS = ["source_file", "loaded_at"]
RAW = CONTENT + LOAD_COLUMNS

# Columns the scoring requests carry besides the features.
REQUEST_KEY = "request_id"
REQUEST_TIME = "requested_at"

# Column names produced by the fitted pipeline's stages.
INDEX_OUT = "OriginIndex"
VECTOR_OUT = "features"
SCALED_OUT = "scaledFeatures"
PREDICTION = "prediction"

# L2 penalty, training share and split seed of the MPG model.
REG_PARAM = 0.01
TRAIN_FRACTION = 0.7
SPLIT_SEED = 42
