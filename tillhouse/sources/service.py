"""HTTP client for the point-of-sale API. This code runs inside Spark tasks."""

import json
import time
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass, field
from datetime import UTC, datetime
from functools import cached_property
from http import HTTPStatus
from http.client import HTTPException
from itertools import batched, count
from pathlib import Path
from urllib.error import HTTPError
from urllib.parse import urlencode
from urllib.request import Request, urlopen

import pyarrow as pa
from pyspark import TaskContext

# List endpoint and page size for each entity. The detail endpoint is ``<path>/detail``.
ENDPOINTS = {
    "order": ("/en/order/closeorder", 100),
    "product": ("/en/product", 100),
    "combo": ("/en/productcombo", 100),
    "group": ("/en/productgroup", 100),
    "staff": ("/en/global/storeusers", 15),
}
TOKEN_PATH = "/id/token"

# HTTP status and body; both are ``None`` if no response was received.
Response = tuple[int | None, str | None]

# Sends one request for an outlet, given a path and query parameters.
Transport = Callable[[str, str, Mapping[str, object]], Response]

RESPONSE_SCHEMA = (
    "response_id bigint, landed_at timestamp_ntz, http_status int, body string"
)
_RESPONSE_ARROW_FIELDS = [
    pa.field("response_id", pa.int64()),
    pa.field("landed_at", pa.timestamp("us")),
    pa.field("http_status", pa.int32()),
    pa.field("body", pa.string()),
]
_RESPONSES_PER_BATCH = 64


@dataclass(frozen=True)
class CredentialsFile:
    """A JSON file with an ``app_id`` and ``secret_key`` per outlet. Required on every executor."""

    path: str

    def __call__(self, outlet: str) -> tuple[str, str]:
        account = self._accounts[outlet]
        return account["app_id"], account["secret_key"]

    @cached_property
    def _accounts(self) -> dict[str, dict[str, str]]:
        return json.loads(Path(self.path).read_text(encoding="utf-8"))


@dataclass
class HttpTransport:
    """Transport for the live API that caches a token per outlet and reauthenticates on expiry.

    ``credentials`` returns an outlet's app id and secret key. It is called inside tasks, so
    secrets never appear in a DataFrame or query plan. Missing credentials are treated as an
    authentication failure.
    """

    base_url: str
    credentials: Callable[[str], tuple[str, str]]
    timeout_seconds: float = 60
    opener: Callable = urlopen
    _tokens: dict[str, str] = field(default_factory=dict, repr=False)

    def __call__(
        self, outlet: str, path: str, params: Mapping[str, object]
    ) -> Response:
        if outlet not in self._tokens:
            status, token = self._sign_in(outlet)
            if token is None:
                return status, None
            self._tokens[outlet] = token
        url = f"{self.base_url}{path}?{urlencode(params)}"
        request = Request(url)
        request.add_unredirected_header("Authorization", self._tokens[outlet])
        status, body = self._send(request)
        if status == HTTPStatus.UNAUTHORIZED:
            del self._tokens[outlet]
        return status, body

    def _sign_in(self, outlet: str) -> tuple[int | None, str | None]:
        try:
            app_id, secret_key = self.credentials(outlet)
        except LookupError:
            return HTTPStatus.UNAUTHORIZED.value, None
        payload = {
            "app_id": app_id,
            "secret_key": secret_key,
            "grant_type": "secret_key",
        }
        headers = {"Content-Type": "application/json"}
        request = Request(
            self.base_url + TOKEN_PATH, json.dumps(payload).encode(), headers
        )
        status, body = self._send(request)
        match _parse_json(body):
            case {"token_type": str(token_type), "access_token": str(token)}:
                return status, f"{token_type} {token}"
        return status, None

    def _send(self, request: Request) -> Response:
        try:
            try:
                response = self.opener(request, timeout=self.timeout_seconds)
            except HTTPError as error:
                response = error
            with response:
                return response.status, response.read().decode(errors="replace")
        except (OSError, HTTPException):
            return None, None


def _parse_json(body: str | None) -> object:
    try:
        return json.loads(body or "")
    except ValueError:
        return None


def _is_valid_response(body: str | None, is_detail: bool) -> bool:
    match _parse_json(body):
        case {"data": dict()}:
            return is_detail
        case {"data": list(), "links": {"next": _}, "meta": {"last_page": int()}}:
            return not is_detail
    return False


@dataclass(frozen=True)
class ServiceClient:
    """API client that wraps a transport with concurrency, retry and chunking settings.

    Attributes:
        transport: Sends one request.
        connections: Number of tasks that send requests concurrently.
        attempts: Maximum number of attempts per request.
        backoff_seconds: Delay before the first retry, doubled for each subsequent retry.
        chunk_requests: Approximate number of requests per write, which bounds the work lost
            when a run is interrupted.
    """

    transport: Transport
    connections: int = 8
    attempts: int = 4
    backoff_seconds: float = 2.0
    chunk_requests: int = 20_000

    def answer(
        self, start_id: int, request_batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Send one partition's requests and yield all responses, including failed attempts.

        Partitions use interleaved id sequences, so response ids are unique and increasing.
        """
        response_ids = count(
            start_id + TaskContext.get().partitionId(), self.connections
        )
        for batch in request_batches:
            schema = pa.schema([*batch.schema, *_RESPONSE_ARROW_FIELDS])
            responses = (
                request | response | {"response_id": next(response_ids)}
                for request in batch.to_pylist()
                for response in self.try_request(request)
            )
            for rows in batched(responses, _RESPONSES_PER_BATCH):
                yield pa.RecordBatch.from_pylist(rows, schema)

    def try_request(self, request: Mapping[str, object]) -> Iterator[dict[str, object]]:
        """Fetch a page or document with retries, yielding each response until one is valid."""
        path, page_size = ENDPOINTS[request["entity"]]
        if is_detail := "record_id" in request:
            path = f"{path}/detail"
            params = {"id": request["record_id"]}
        else:
            date_params = {
                key: request[key] for key in ("start_date", "end_date") if request[key]
            }
            params = {"per_page": page_size, "page": request["page_no"], **date_params}
        for attempt in range(self.attempts):
            if attempt:
                time.sleep(self.backoff_seconds * 2 ** (attempt - 1))
            status, body = self.transport(request["outlet_name"], path, params)
            landed_at = datetime.now(UTC).replace(tzinfo=None)
            yield {"landed_at": landed_at, "http_status": status, "body": body}
            if _is_valid_response(body, is_detail):
                return
