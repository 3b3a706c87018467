"""Table schemas and foreign keys for the point-of-sale warehouse.

Each schema lists the columns that dashboards expect, in their stored order. A column ``f<name>``
is the display-formatted version of ``<name>``, and ``timestamp`` is midnight of the business date
on which a row was loaded. A combo is a bundle of products.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from tillhouse.functions.casting import convert
from tillhouse.schema import OUTLET_BUCKET_COLUMN, Table

ORDERS = Table(
    "close_order",
    """
    id varchar(50) not null, order_no varchar(50) not null, reseller_order_id varchar(50),
    provider_order_id varchar(50), order_date timestamp_ntz, payment_due_date timestamp_ntz,
    forder_date timestamp_ntz, fpayment_due_date timestamp_ntz, customer_name string,
    customer_email string, shipping_to string, currency_id varchar(50), order_amount decimal(20,2),
    forder_amount decimal(20,2), total_amount decimal(20,2), ftotal_amount decimal(20,2),
    is_paid varchar(50), payment_mode_id2 varchar(50), payment_type_id varchar(50),
    payment_type_name varchar(50), payment_ref string, payment_from_bank string, status varchar(50),
    modified_time timestamp_ntz, status_desc string, reseller_order_no varchar(50),
    reseller_total_amount decimal(20,2), freseller_total_amount decimal(20,2),
    provider_order_no varchar(50), provider_total_amount decimal(20,2),
    fprovider_total_amount decimal(20,2), customer_text string, shipping_text string,
    timestamp timestamp_ntz, outlet_name varchar(100)
    """,
    bookkeeping="order_day date",
    partition="order_day",
    keys=("id", "order_no"),
)

ORDER_DETAILS = Table(
    "close_order_detail",
    """
    id bigint not null, order_no varchar(100), store_id bigint, serve_by_id bigint,
    serve_by_name varchar(200), sales_by_id bigint, station varchar(200), order_source varchar(100),
    order_date date, order_time string, customer_id bigint, table_no varchar(200), total_guest int,
    shipping_to varchar(255), shipping_address varchar(255), shipping_city_id bigint,
    shipping_subdistrict_id bigint, shipping_country_id bigint, shipping_postal_code varchar(200),
    shipping_phone varchar(200), drop_ship_store_name varchar(255),
    drop_ship_sender_name varchar(255), drop_ship_contact_phone varchar(200), notes string,
    currency_id varchar(100), exchange_rate decimal(18,4), order_amount decimal(18,2),
    non_tax_amount decimal(18,2), discount_sales_id bigint, discount_voucher_id bigint,
    discount_voucher_code varchar(250), discount_amount decimal(18,2), tax_amount decimal(18,2),
    service_charge_amount decimal(18,2), shipping_cost decimal(18,2), redeemed_amount decimal(18,2),
    rounded_amount decimal(18,2), credit_payment_amount decimal(18,2), total_amount decimal(18,2),
    total_weight decimal(18,2), is_paid varchar(50), cash_payment varchar(50),
    payment_date timestamp_ntz, payment_due_date date, payment_terms int, payment_mode_id bigint,
    payment_currency_id varchar(10), payment_exchange_rate decimal(18,4),
    payment_amount decimal(18,2), payment_ref varchar(100), payment_from_bank varchar(200),
    payment_payee varchar(200), payment_received_by varchar(200), payment_mode_id2 bigint,
    payment_ref2 varchar(100), payment_amount2 decimal(18,2), payment_charge decimal(18,2),
    shipping_courier_id bigint, shipping_service_type varchar(100), shipping_track_no varchar(200),
    shipping_date date, received_date date, is_hold_stock varchar(50), stock_deducted varchar(50),
    total_cost_amount decimal(18,2), beginning_points int, earned_points int, redeemed_points int,
    balance_points int, auto_cancel_date date, reseller_order_id bigint, provider_order_id bigint,
    is_posted_to_provider varchar(50), cancel_by_reseller varchar(50),
    unique_payment_code varchar(100), jurnal_posted varchar(50), status varchar(50),
    stock_in_processing varchar(50), stock_last_processed timestamp_ntz, created_from varchar(100),
    created_by varchar(200), created_time timestamp_ntz, modified_from varchar(100),
    modified_by varchar(200), modified_time timestamp_ntz, sales_by_name varchar(200),
    currency_name varchar(100), customer_name varchar(200), customer_email varchar(200),
    customer_phone varchar(100), shipping_city_name varchar(200),
    shipping_city_district varchar(200), shipping_subdistrict_name varchar(200),
    shipping_state_id bigint, shipping_state_name varchar(200), shipping_country_name varchar(200),
    payment_type_id varchar(100), payment_type_name varchar(200), payment_mode_name varchar(200),
    bt_bank_name varchar(200), bt_account_name varchar(200), bt_account_no varchar(100),
    payment_instructions string, payment_type_id2 varchar(100), payment_type_name2 varchar(200),
    payment_mode_name2 varchar(200), bt_bank_name2 varchar(200), bt_account_name2 varchar(200),
    bt_account_no2 varchar(100), payment_instructions2 string, shipping_courier_name varchar(200),
    shipping_track_url varchar(255), status_desc varchar(255), reseller_order_no1 varchar(10),
    is_order_from_reseller varchar(50), forder_date date, fpayment_date date,
    fpayment_due_date date, fshipping_date date, freceived_date date, has_discount varchar(50),
    has_tax varchar(50), has_service_charge varchar(50), has_shipping_cost varchar(50),
    has_redeemed_amount varchar(50), has_rounded_amount varchar(50), forder_amount decimal(18,2),
    fdiscount_amount decimal(18,2), fredeemed_amount decimal(18,2), fshipping_cost decimal(18,2),
    ftax_amount decimal(18,2), fservice_charge_amount decimal(18,2), frounded_amount decimal(18,2),
    ftotal_amount decimal(18,2), fpayment_amount decimal(18,2), fpayment_amount2 decimal(18,2),
    fcredit_payment_amount decimal(18,2), fpayment_charge decimal(18,2), attachment string,
    ftotal_weight decimal(18,2), serve_bys string, orderitems string,
    fdiscount_percent decimal(5,2), total_item_qty int, ftotal_item_qty int,
    credit_outstanding_amount decimal(18,2), fcredit_outstanding_amount decimal(18,2),
    creditpayments string, is_supervisor varchar(50), translogs string, self_pickup varchar(50),
    is_credit varchar(50), timestamp timestamp_ntz
    """,
    bookkeeping="outlet_name string, order_day date",
    partition="order_day",
    keys=("id",),
)

ORDER_LINES = Table(
    "close_order_detail_orderitem",
    """
    id varchar(255) not null, addon_price decimal(18,2), amount decimal(18,2),
    cost_amount decimal(18,2), cost_price decimal(18,2), created_by varchar(255),
    created_from varchar(255), created_time timestamp_ntz, deal_id varchar(255),
    deal_photo varchar(1000), deal_photo_md varchar(1000), deal_photo_xs varchar(1000),
    deal_title varchar(1000), discount decimal(18,2), famount decimal(18,2),
    fdiscount varchar(1000), fprice decimal(18,2), ftotal_weight decimal(18,2),
    fweight decimal(18,2), loyalty_points decimal(18,2), modified_by varchar(255),
    modified_from varchar(255), modified_time timestamp_ntz, note string, order_with_serial boolean,
    photo_md varchar(1000), photo_variant_md varchar(1000), photo_variant_xs varchar(1000),
    photo_xs varchar(1000), price decimal(18,2), product_combo_id varchar(255),
    product_combo_name varchar(1000), product_combo_photo varchar(1000),
    product_combo_photo_md varchar(1000), product_combo_photo_xs varchar(1000),
    product_id varchar(1000), product_name varchar(1000), product_photo varchar(1000),
    product_sku varchar(255), product_variant_id varchar(255), product_variant_name varchar(1000),
    product_variant_photo varchar(1000), product_variant_sku varchar(255), products string, qty int,
    sales_order_id varchar(1000), serial_no varchar(255), status varchar(1),
    total_loyalty_points decimal(18,2), total_weight varchar(255), weight varchar(255)
    """,
    bookkeeping="outlet_name string, order_day date",
    partition="order_day",
    keys=("id",),
)

PRODUCTS = Table(
    "products",
    """
    id bigint, photo_md varchar(255), photo_xs varchar(255), name varchar(255), sku varchar(50),
    klasifikasi_id bigint, klasifikasi varchar(100), category_id bigint, category_name varchar(100),
    brand_id bigint, brand_name varchar(100), published varchar(100), pos_hidden varchar(100),
    description string, notes string, published_date date, collections string,
    stock_qty decimal(18,2), hold_qty decimal(18,2), is_out_stock varchar(100),
    low_stock_alert decimal(18,2), market_price decimal(18,2), buy_price decimal(18,2),
    fbuy_price varchar(50), last_buy_price decimal(18,2), flast_buy_price varchar(50),
    sell_price decimal(18,2), sell_price_pos decimal(18,2), fsell_price varchar(50),
    fsell_price_pos varchar(50), has_variant varchar(100), with_lpoint varchar(100),
    variants string, store_name varchar(255), store_url varchar(255), track_inventory varchar(100),
    max_sell_price decimal(18,2), min_sell_price decimal(18,2), max_sell_price_pos decimal(18,2),
    min_sell_price_pos decimal(18,2), fmax_sell_price varchar(50), fmin_sell_price varchar(50),
    fmax_sell_price_pos varchar(50), fmin_sell_price_pos varchar(50), name_sku_variant varchar(50),
    length_dimension decimal(18,2), width_dimension decimal(18,2), high_dimension decimal(18,2),
    weight_dimension decimal(18,2), timestamp timestamp_ntz, outlet_name varchar(100)
    """,
    bookkeeping=f"{OUTLET_BUCKET_COLUMN} int",
    partition=OUTLET_BUCKET_COLUMN,
)

PRODUCT_DETAILS = Table(
    "products_detail",
    """
    id bigint, photo_md varchar(255), photo_xs varchar(255), name varchar(255), sku varchar(50),
    klasifikasi_id bigint, klasifikasi varchar(100), category_id bigint, category_name varchar(100),
    published_date date, fpublished_date varchar(50), stock_qty decimal(18,2),
    has_variant varchar(100), with_lpoint varchar(100), variant string, photos string,
    collections string, store_id bigint, store_name varchar(255), product_group_id bigint,
    description string, notes string, market_price decimal(18,2), fmarket_price varchar(50),
    buy_price decimal(18,2), last_buy_price decimal(18,2), sell_price decimal(18,2),
    sell_price_pos decimal(18,2), fbuy_price varchar(50), flast_buy_price varchar(50),
    fsell_price varchar(50), fsell_price_pos varchar(50), comission decimal(18,2),
    fcomission varchar(50), is_comission_percentage varchar(100), loyalty_points decimal(18,2),
    condition_id varchar(50), brand_id bigint, is_featured varchar(100), is_sale varchar(100),
    is_new_release varchar(100), is_popular varchar(100), is_preorder varchar(100),
    is_out_stock varchar(100), is_raw_material varchar(100), track_inventory varchar(100),
    variant_label varchar(255), default_variant_id bigint, require_shipping varchar(100),
    non_taxable varchar(100), weight decimal(18,4), fweight varchar(50), min_order decimal(18,2),
    max_order decimal(18,2), hold_qty decimal(18,2), low_stock_alert decimal(18,2), photo_id bigint,
    published varchar(100), pos_sell_price_dynamic varchar(100), pos_hidden varchar(100),
    copy_product_id bigint, predefined_order_notes string, order_with_serial varchar(100),
    has_material varchar(100), supplier_id bigint, status varchar(10), meta_keywords string,
    meta_description string, reviewer_rating decimal(18,2), reviewer_total int, viewed int,
    viewed_time timestamp_ntz, created_from varchar(50), created_by varchar(100),
    created_time timestamp_ntz, modified_from varchar(50), modified_by varchar(100),
    modified_time timestamp_ntz, modified_sync_time timestamp_ntz, stock_sync_time timestamp_ntz,
    condition_name varchar(100), brand_name varchar(100), uom varchar(50),
    max_sell_price decimal(18,2), min_sell_price decimal(18,2), max_sell_price_pos decimal(18,2),
    min_sell_price_pos decimal(18,2), fmax_sell_price varchar(50), fmin_sell_price varchar(50),
    fmax_sell_price_pos varchar(50), fmin_sell_price_pos varchar(50),
    has_branches_stock_info varchar(100), branches_stock_info string,
    length_dimension decimal(18,2), width_dimension decimal(18,2), high_dimension decimal(18,2),
    weight_dimension decimal(18,2), timestamp timestamp_ntz
    """,
    bookkeeping=f"outlet_name string, {OUTLET_BUCKET_COLUMN} int",
    partition=OUTLET_BUCKET_COLUMN,
)

# Columns shared by the combo list and combo detail tables.
_COMBO_COLUMNS = """
    id bigint, store_id bigint, name varchar(255), sku varchar(255), description varchar(255),
    buy_price decimal(18,2), fbuy_price varchar(255), sell_price decimal(18,2),
    sell_price_pos decimal(18,2), fsell_price varchar(255), fsell_price_pos varchar(255),
    market_price decimal(18,2), fmarket_price varchar(255), comission decimal(18,2),
    fcomission varchar(255), loyalty_points decimal(18,2), require_shipping varchar(100),
    weight decimal(18,4), min_order int, max_order int, non_taxable varchar(100),
    track_inventory varchar(100), stock_qty varchar(255), low_stock_alert varchar(255),
    accept_preorder varchar(100), is_out_stock varchar(100), published varchar(100),
    published_date date, fpublished_date varchar(255), pos_sell_price_dynamic varchar(100),
    pos_hidden varchar(100), meta_keywords varchar(255), meta_description varchar(255),
    photo varchar(255), photo_md varchar(255), photo_xs varchar(255), photo_width int,
    photo_height int, reviewer_rating decimal(18,4), reviewer_total int, viewed int,
    viewed_time timestamp_ntz, copy_product_combo_id bigint, status varchar(100)
"""

COMBOS = Table(
    "products_combo",
    f"{_COMBO_COLUMNS}, timestamp timestamp_ntz, outlet_name varchar(100)",
    bookkeeping=f"{OUTLET_BUCKET_COLUMN} int",
    partition=OUTLET_BUCKET_COLUMN,
)

COMBO_DETAILS = Table(
    "products_combo_detail",
    f"{_COMBO_COLUMNS}, items string, timestamp timestamp_ntz",
    bookkeeping=f"outlet_name string, {OUTLET_BUCKET_COLUMN} int",
    partition=OUTLET_BUCKET_COLUMN,
)

COMBO_COMPONENTS = Table(
    "products_combo_detail_items",
    """
    id bigint, parent_id bigint, product_combo_id bigint, product_id bigint,
    product_variant_id bigint, qty int, view_order int, photo_md varchar(255),
    photo_xs varchar(255), product_name varchar(255), product_sku varchar(255),
    product_group_name varchar(255), product_variant_name varchar(255),
    product_variant_sku varchar(255), product_has_variant varchar(100)
    """,
    bookkeeping=f"outlet_name string, {OUTLET_BUCKET_COLUMN} int",
    partition=OUTLET_BUCKET_COLUMN,
)

PRODUCT_GROUPS = Table(
    "products_group",
    "outlet_name string, timestamp timestamp_ntz",
    bookkeeping="response_id bigint, pos int",
    open_ended=True,
)

STAFF = Table(
    "staff",
    "outlet_name string, timestamp timestamp_ntz",
    bookkeeping="response_id bigint, pos int",
    open_ended=True,
)

OUTLETS = Table(
    "outlets", "outlet_name string not null, store_id bigint, store_name string"
)

ORDER_TABLES = (ORDERS, ORDER_DETAILS, ORDER_LINES)
CATALOG_TABLES = (PRODUCTS, PRODUCT_DETAILS, COMBOS, COMBO_DETAILS, COMBO_COMPONENTS)
STORED_TABLES = ORDER_TABLES + CATALOG_TABLES

# Target tables for each entity's list records and detail documents.
LIST_TABLES = {"order": ORDERS, "product": PRODUCTS, "combo": COMBOS}
DETAIL_TABLES = {
    "order": ORDER_DETAILS,
    "product": PRODUCT_DETAILS,
    "combo": COMBO_DETAILS,
}


@dataclass(frozen=True)
class ForeignKey:
    """A reference from ``child.column`` to ``parent.id``. Referential integrity is not enforced."""

    child: Table
    column: str
    parent: Table

    def parent_keys(self, parent_df: DataFrame, *extra_columns: str) -> DataFrame:
        """Select the parent ids, renamed and cast to match the child's foreign key column."""
        target_type = self.child.field(self.column).type
        key_expr = (
            "id"
            if self.parent.field("id").type == target_type
            else convert("id", target_type)
        )
        return parent_df.selectExpr(f"{key_expr} AS {self.column}", *extra_columns)


FOREIGN_KEYS = {
    fk.child: fk
    for fk in (
        ForeignKey(ORDER_DETAILS, "id", ORDERS),
        ForeignKey(ORDER_LINES, "sales_order_id", ORDERS),
        ForeignKey(PRODUCT_DETAILS, "id", PRODUCTS),
        ForeignKey(COMBO_DETAILS, "id", COMBOS),
        ForeignKey(COMBO_COMPONENTS, "product_combo_id", COMBOS),
    )
}


def get_foreign_keys_to(parent: Table) -> list[ForeignKey]:
    """Return all foreign keys that reference ``parent``."""
    return [fk for fk in FOREIGN_KEYS.values() if fk.parent == parent]
