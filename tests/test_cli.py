import os

from ledgerlift.cli import build_parser, main


def test_parser_requires_locations():
    args = build_parser().parse_args(["migrate", "--input", "in", "--output", "out", "--strict"])
    assert (args.input, args.output, args.strict, args.run_id) == ("in", "out", True, None)


def test_migrate_command_writes_six_outputs(spark, sf_small, out_dir):
    target = os.path.join(out_dir, "run")
    assert main(["migrate", "--input", sf_small, "--output", target, "--run-id", "20260115_0930"]) == 0
    written = sorted(n for n in os.listdir(target) if not n.startswith("_"))
    assert written == sorted(
        [
            "crm_ready_records_20260115_0930",
            "ERR_MISSING_REGION_MAPPING_20260115_0930",
            "ERR_MISSING_CUSTOMER_REFERENCE_20260115_0930",
            "ERR_INVALID_STATUS_20260115_0930",
            "ERR_DUPLICATE_EXTERNAL_ID_20260115_0930",
            "ERR_MANDATORY_FIELDS_20260115_0930",
        ]
    )
