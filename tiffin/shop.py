"""The shop's business rules. Operators use these values as their defaults."""

from datetime import timedelta
from typing import NamedTuple


class GeoPoint(NamedTuple):
    """A latitude/longitude pair in decimal degrees."""

    lat: float
    lon: float


# Order statuses, in lifecycle order.
PLACED = "PLACED_ORDER"
CONFIRMED = "ORDER_CONFIRMED"
PREPARING = "BEING_PREPARED"
COOKING = "BEING_COOKED"
DISPATCHED = "OUT_FOR_DELIVERY"
DELIVERED = "DELIVERED"
LIFECYCLE = (PLACED, CONFIRMED, PREPARING, COOKING, DISPATCHED, DELIVERED)

# Maximum event-time gap for joining a status to an order record, and the streaming grace period for late records.
STATUS_JOIN_WINDOW = timedelta(hours=2)
STATUS_GRACE = timedelta(hours=4)

# Sliding-window order totals: window size, slide interval, and grace period for late orders.
WINDOW_SIZE = timedelta(seconds=60)
WINDOW_SLIDE = timedelta(seconds=1)
WINDOW_GRACE = timedelta(seconds=60)

# Retention period for stored rows, and the cooking time after which an order counts as stuck.
RETENTION = timedelta(days=1)
COOKING_LIMIT = timedelta(minutes=1)

# Origin of every delivery, and the courier speed assumed for ETAs.
SHOP_LOCATION = GeoPoint(12.978268132410502, 77.59408889388118)
COURIER_SPEED_KMH = 150

# Vertices of the delivery area polygon; the last vertex implicitly connects to the first.
SERVICE_AREA = (
    GeoPoint(13.068435398495534, 77.49105088969723),
    GeoPoint(12.990166178540756, 77.47525804301755),
    GeoPoint(12.911872285691553, 77.48143785258786),
    GeoPoint(12.875058978354334, 77.5164567734863),
    GeoPoint(12.8596627183304, 77.60778062602536),
    GeoPoint(12.901163518471398, 77.7087175156738),
    GeoPoint(12.960056055140743, 77.72245042583005),
    GeoPoint(12.984813534241871, 77.75334947368161),
    GeoPoint(13.013582640465126, 77.7251970078613),
    GeoPoint(13.060408925722843, 77.64760606547848),
    GeoPoint(13.08314992060076, 77.65859239360348),
    GeoPoint(13.102879378644063, 77.61258714458005),
    GeoPoint(13.091844452767342, 77.55559556743161),
)

# City bounding box (south-west and north-east corners). Models are trained only on deliveries inside it.
CITY_BOUNDS = (GeoPoint(12.8, 77.4), GeoPoint(13.2, 77.8))
