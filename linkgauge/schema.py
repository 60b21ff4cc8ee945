"""Column names shared by traffic reports, site lists and model tables."""

# Maps each report file header to the column name used in all tables.
REPORT_HEADERS = {
    "Servicio": "servicio",
    "Nombre de Interface": "nombre_de_interface",
    "Received Percent Utilization": "received_percent_utilization",
    "Transmit Percent Utilization": "transmit_percent_utilization",
    "Porcentaje de Utilizacion": "porcentaje_de_utilizacion",
    "Picos Recibidos bps": "picos_recibidos_bps",
    "Picos Transmitidos bps": "picos_transmitidos_bps",
    "Velocidad": "velocidad",
    "Average Receive bps": "average_receive_bps",
    "Average Received bps": "average_received_bps",
    "Average Transmit bps": "average_transmit_bps",
    "Total Bytes Recibidos": "total_bytes_recibidos",
    "Total Bytes Enviados": "total_bytes_enviados",
    "Timestamp": "reading_time",
}
REPORT_COLUMNS = tuple(REPORT_HEADERS.values())

# Headers required to enrich and label a report.
REQUIRED_HEADERS = (
    "Servicio",
    "Received Percent Utilization",
    "Transmit Percent Utilization",
)

RECEIVED_UTILIZATION = "received_percent_utilization"
TRANSMIT_UTILIZATION = "transmit_percent_utilization"
PERCENT_COLUMNS = (
    RECEIVED_UTILIZATION,
    TRANSMIT_UTILIZATION,
    "porcentaje_de_utilizacion",
)
RATE_COLUMNS = (
    "picos_recibidos_bps",
    "picos_transmitidos_bps",
    "velocidad",
    "average_receive_bps",
    "average_received_bps",
    "average_transmit_bps",
)
VOLUME_COLUMNS = ("total_bytes_recibidos", "total_bytes_enviados")
MEASURE_COLUMNS = PERCENT_COLUMNS + RATE_COLUMNS + VOLUME_COLUMNS

SOURCE_FILE = "source_file"
REPORT_DATE = "fecha_archivo"
SERVICE = "servicio"
NODE = "node_name"
CRITICAL = "canal_critico"
SHEET_ROW = "sheet_row"
EXTRA_COLUMNS = "extra_columns"
POLL_TIME = "reading_time"

# A loaded reading has a stable composite key: source file, line number and match number.
LINE_NUMBER_COLUMNS = ("line_no", "line_id")
MATCH_NO = "match_no"
# Metadata key that lists the source columns of a row ID derived from such a key.
DERIVED_FROM = "made_of"

# Added by type conversion: a struct with the raw text of changed values, and two metadata keys on string columns.
RAW_TEXT = "as_written"
INFERRED_TYPE = "inferred_type"
IS_EMPTY = "is_empty"

EVENT = "overutilization_event_now"
LABEL = "overutilization_risk"
SUBSET = "subset"

# Prediction tables pair actual labels with scores; scored tables pair readings with scores.
ACTUAL = "actual"
PREDICTED_PROBABILITY = "predicted_probability"
PREDICTED_RISK = "predicted_risk"
RISK_PROBABILITY = "risk_probability"
RISK_PREDICTION = "risk_prediction"

# Leading columns of an export, in the order network planners expect.
BUSINESS_COLUMNS = (
    "servicio",
    "nombre_de_interface",
    "total_bytes_recibidos",
    "total_bytes_enviados",
    "picos_recibidos_bps",
    "picos_transmitidos_bps",
    "velocidad",
    "reading_time",
    "average_receive_bps",
    "average_transmit_bps",
    "source_file",
    "fecha_archivo",
    "ds",
    "tipo_de_sede",
    "departamento",
    "ciudad",
    "sede",
    "bw",
    "siglapapa",
    "unidad",
    "dependencia",
    "medio",
    "tipo_de_servicio",
    "proveedor",
    "ip_loopback",
    "sap",
    "pe_mpls",
    "fecha_revision",
    EVENT,
    LABEL,
    RISK_PROBABILITY,
    RISK_PREDICTION,
)
