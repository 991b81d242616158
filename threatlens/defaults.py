"""Default settings, used as default argument values throughout the package."""

# Kafka broker and topic that producers publish logs to.
BROKER = "localhost:9092"
LOG_TOPIC = "network-raw-logs"

# A score strictly above the threshold blocks the request's source IP until the TTL expires.
THREAT_THRESHOLD = 0.5
THREAT_KEY_PREFIX = "threat:"
BLOCK_TTL_SECONDS = 300

# Sliding windows for the traffic statistics, and the watermark delay for late data.
WINDOW_SECONDS = 10
SLIDE_SECONDS = 5
LATENESS_SECONDS = 10

# Threat classifier and training parameters.
LIVE_MODEL = "live"
FEATURES = ("response_size", "latency_ms", "is_error")
FOREST_TREES = 100
FOREST_DEPTH = 3
HOLDOUT_FRACTION = 0.2
SEED = 42

# Approximate cap on the labelled rows used for training. Scores and accuracy always cover all rows.
MAX_TRAINING_ROWS = 1_000_000

# The values of attack_type that count as ground truth.
NORMAL = "Normal"
ATTACK_TYPES = ("DDoS", "SQLi", "Brute Force")
