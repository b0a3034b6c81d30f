"""Schema definitions for all input tables."""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

TEXT = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
FLAG = BooleanType()


def _build_schema(**fields: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


EVENT_SCHEMA = _build_schema(
    event_time=TEXT,
    event_type=TEXT,
    product_id=LONG,
    category_id=LONG,
    category_code=TEXT,
    brand=TEXT,
    price=DOUBLE,
    user_id=LONG,
    user_session=TEXT,
)
EVENT_COLUMNS = EVENT_SCHEMA.fieldNames()

ORDER_LINE_SCHEMA = _build_schema(
    row_no=LONG,
    order_id=LONG,
    customer_id=LONG,
    order_date=TEXT,
    age=INT,
    gender=TEXT,
    product_category=TEXT,
    unit_price=DOUBLE,
    quantity=INT,
    discount_amount=DOUBLE,
    total_amount=DOUBLE,
    payment_method=TEXT,
    device_type=TEXT,
    session_duration_minutes=DOUBLE,
    pages_viewed=INT,
    is_returning_customer=FLAG,
    delivery_time_days=INT,
    customer_rating=INT,
)

ATTACHMENT_SCHEMA = _build_schema(
    type=TEXT,
    category=TEXT,
    file_type=TEXT,
    name=TEXT,
    file_name=TEXT,
    path=TEXT,
    file_path=TEXT,
    created_at=TEXT,
    file_created_at=TEXT,
    supplemented=FLAG,
)

MESSAGE_SCHEMA = _build_schema(
    role=TEXT, content=TEXT, reasoning=TEXT, created_at=TEXT, model=TEXT, is_error=FLAG
)

# Schema of the JSON object in a chat file.
CHAT_RECORD_SCHEMA = _build_schema(
    id=TEXT,
    created_at=TEXT,
    updated_at=TEXT,
    model=TEXT,
    selected_results=ArrayType(ATTACHMENT_SCHEMA),
    messages=ArrayType(MESSAGE_SCHEMA),
)

SAVED_BASKET_SCHEMA = _build_schema(user_session=TEXT, items_text=TEXT)

SEGMENT_MODEL_SCHEMA = _build_schema(
    cluster_id=LONG,
    feature=TEXT,
    feature_mean=DOUBLE,
    feature_scale=DOUBLE,
    centre=DOUBLE,
)

TABLE_SCHEMAS = {
    "shop_events": EVENT_SCHEMA,
    "event_deliveries": StructType(
        [StructField("delivery_date", DateType()), *EVENT_SCHEMA.fields]
    ),
    "event_csv_lines": _build_schema(file_name=TEXT, line_no=LONG, line_text=TEXT),
    "shop_orders": ORDER_LINE_SCHEMA,
    "saved_baskets": SAVED_BASKET_SCHEMA,
    "segment_model": SEGMENT_MODEL_SCHEMA,
    "chat_files": _build_schema(file_name=TEXT, modified_at=TimestampType(), body=TEXT),
    "chat_saves": _build_schema(
        save_id=LONG,
        received_at=TimestampType(),
        id=TEXT,
        history_id=TEXT,
        created_at=TEXT,
        model=TEXT,
        selected_results=ArrayType(ATTACHMENT_SCHEMA),
        messages=ArrayType(MESSAGE_SCHEMA),
    ),
    "chat_requests": _build_schema(
        request_id=LONG,
        question=TEXT,
        model=TEXT,
        selected_results=ArrayType(ATTACHMENT_SCHEMA),
        conversation_history=ArrayType(MESSAGE_SCHEMA),
    ),
    "attached_files": _build_schema(file_path=TEXT, body=TEXT),
}
