"""Fixed values of the track-file format and of the trajectory questions."""

# Lines at the top of every .plt file that carry no fix.
PLT_HEADER_LINES = 6

# Largest number of data lines a track file may have; longer files are dropped whole.
MAX_POINTS_PER_ACTIVITY = 2500

# Altitude value meaning "unknown" in track files.
UNKNOWN_ALTITUDE = -777

# Feet to metres.
FEET_TO_METRES = 0.3048

# Mean earth radius used for haversine distances, in kilometres and in metres.
EARTH_RADIUS_KM = 6371.0088
EARTH_RADIUS_M = 6371008.8

# Two consecutive fixes at least this many seconds apart make a recording gap.
GAP_SECONDS = 300

# Grid cells are coordinates rounded to this many decimals.
CELL_DECIMALS = 3

# Names of the landing tables (raw files line by line) and of the stored tables.
USER_DIRS = "user_dirs"
LABELED_IDS = "labeled_ids"
PLT_LINES = "plt_lines"
LABEL_LINES = "label_lines"
STORE_USERS = "geo_users"
STORE_ACTIVITIES = "geo_activities"
STORE_POINTS = "geo_points"
TRIP_ACTIVITIES = "trip_activities"
TRIP_POINTS = "trip_points"

# Streams take files of any age: by default Spark skips those a week older than the newest one,
# and exports often keep their files' original dates.
MAX_FILE_AGE = "100000d"
