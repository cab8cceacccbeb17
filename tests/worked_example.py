"""Four raw CSV files, small enough to calculate expected results by hand. All borrowers are synthetic."""

from pathlib import Path

from loanloom.schemas import RAW_APPLICATIONS, RAW_BUREAU, RAW_PAYMENTS, RAW_PREVIOUS

RAW_CSV_LINES = {
    RAW_APPLICATIONS: [
        "1,M,100000,1,-500,Drivers,Secondary,Married",
        "1,M,100000,1,-500,Drivers,Secondary,Married",
        "2,,bad,,9999,,Higher,Single",
        "3,F,100000,0,,Drivers,,Married",
        "4,F,300000,0,-10,Managers,Higher,Widow",
        "5,M,16777217,1,7,Managers,Secondary,Single",
    ],
    RAW_BUREAU: [
        "1,Active,Card,1000,50",
        "1,Active,Card,1000,50",
        "1,Closed,Card,,0",
        "1,Closed,Card,0,0",
        "2,active,,500,",
        "9,Active,Card,1,1",
    ],
    RAW_PREVIOUS: [
        "10,1,100,Approved,Cash",
        "11,1,,,",
        "12,3,200.5,Refused,Cash",
        "13,9,5,Approved,Cash",
    ],
    RAW_PAYMENTS: [
        "10,10,10,-30",
        "10,10,5,-3.9",
        "11,20,,",
        "11,20,20,-100",
        "12,7,7,4",
        "13,1,1,1",
    ],
}


def write_raw_files(output_dir: Path) -> str:
    output_dir.mkdir(parents=True, exist_ok=True)
    for layout, lines in RAW_CSV_LINES.items():
        header = ",".join(layout.loaded_schema.names).upper()
        (output_dir / layout.file_name).write_text("\n".join([header, *lines]) + "\n")
    return str(output_dir)
