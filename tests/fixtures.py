"""Small hand-made inputs with hand-traced expected results."""

# Fourteen position reports (time, vid, speed, xway, lane, dir, seg, pos) in
# delivery order, made up for the tests.  They straddle window edges (29/30,
# 3599/3600), put segments 44, 45, 60 and 61 around the speeding range,
# repeat vehicle 1 on two highways and give vehicle 2 a mean of 45.5, which
# truncates to 45.
GOLDEN_LINES = """\
0,1,50,0,1,0,45,237600
0,2,45,0,4,0,47,248160
5,7,90,0,2,1,47,248200
10,2,46,0,4,0,47,248300
12,0,60,0,1,0,60,316800
15,5,99,0,1,0,61,322080
20,6,99,0,1,0,44,232320
25,1,70,1,4,0,47,248400
29,1,53,0,1,0,46,242880
30,1,46,0,1,0,47,248500
40,3,90,0,3,1,47,248600
3599,8,10,0,4,1,10,52800
3600,2,30,0,4,0,47,248700
3610,9,0,1,0,0,47,248800
""".splitlines()

# Expected CSV lines at the default parameters, as multisets.
GOLDEN_EXIT_LANES = ["0,0,4,3", "25,1,4,1", "3600,0,4,1"]
GOLDEN_SPEEDING = ["0,0,2,[ 1 - 0 ]", "25,1,1,[ 1 ]", "30,0,1,[ 1 ]"]
GOLDEN_SEGMENT_AVG = ["2,0,45", "7,0,90", "1,1,70", "1,0,46", "3,0,90", "2,0,30", "9,1,0"]
GOLDEN_SEGMENT_FASTEST = ["7,0,90", "1,1,70", "2,0,30", "9,1,0"]

# Lines for the exit-lane job, which needs fields 0, 3 and 4: (line, accepted).
# Made up for the tests; most are deliberately malformed.
EXIT_LANE_INGEST_CASES = [
    ("1,2,3,0,4", True),             # nothing after the last needed field is required
    ("1,2,3,0,4,0,47,5,6", True),    # extra fields are ignored
    ("1,x,3,0,4,0,47", True),        # the vehicle id is never parsed
    ("1,2,3,+0,4", True),            # a sign is allowed
    ("1,2,3,０,4", True),        # a full-width zero is a decimal digit
    ("1,2,3,x,1,0,47", False),       # parsed before the lane filter would drop it
    ("1,2,3,,4", False),             # empty field
    ("1,2,3, 0,4", False),           # no trimming
    ('1,2,3,"0",4', False),          # no quoting
    ("1,2,3,0.0,4", False),          # not an integer
    ("1,2,3,2147483648,4", False),   # outside 32 bits
    ("1,2,3", False),                # too short
    ("1,2,3,0,4\r", False),          # carriage return inside a needed field
    ("1,2,3,0,", False),             # trailing empty field dropped: too short
    ("--5,2,3,0,4", False),          # doubled sign
    ("time,vid,speed,xway,lane,dir,seg,pos", False),  # header
    ("", False),                     # blank line
]


def golden_reports(spark):
    rows = []
    for seq, line in enumerate(GOLDEN_LINES):
        t, vid, speed, xway, lane, d, seg, pos = (int(v) for v in line.split(","))
        rows.append((seq, t, vid, speed, xway, lane, d, seg, pos))
    return spark.createDataFrame(
        rows, "seq bigint, time_s bigint, vid int, speed int, xway int, lane int, dir int, "
              "seg int, pos int")


def lines_frame(spark, lines, src_file="gw/batch.csv"):
    return spark.createDataFrame([(i, src_file, line) for i, line in enumerate(lines)],
                                 "line_id bigint, src_file string, line string")
