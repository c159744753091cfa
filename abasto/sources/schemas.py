"""Explicit schemas for the business tables. Schemas are never inferred, so codes keep their leading zeros.

Money and quantities are ``decimal(18,4)`` and rates are ``decimal(9,4)``. A string ``active`` flag is true only when it
is ``'S'``, and an integer ``status`` flag only when it is 1. Codes are not unique across tenants, so ``tenant`` is part
of every key except ``cart_id``, ``promo_id``, ``event_id`` and ``call_id``.
"""

# Join keys list their most selective column first, because a sort-merge join compares that column's prefix first.
CUSTOMER_KEY = ["customer_id", "tenant"]
PRODUCT_KEY = ["sku", "tenant"]
STORE_KEY = ["store", "tenant"]
STOCK_KEY = ["sku", "store", "tenant"]
INVOICE_KEY = ["tx_no", "store", "register", "tenant"]
CART_KEY = ["cart_id", "tenant"]
LINE_KEY = ["cart_id", "line_id"]
PROMOTION_KEY = ["promo_id", "tenant"]
SESSION_KEY = ["sender", "tenant"]

SCHEMAS = {
    # One row per tenant, with its settings, small lookup lists, FAQ and message templates.
    "companies": """
        tenant string, base_list string, tax_rate decimal(9,4), phone_number_id string, agent string,
        price_lists array<struct<list_id: string, active: string>>,
        categories array<struct<category_id: string, name: string>>,
        brands array<struct<brand_id: string, name: string>>,
        units array<struct<unit_id: string, name: string>>,
        faq array<struct<question: string, answer: string>>,
        faq_csv string,
        chat_context array<struct<entry_key: string, entry_value: string>>,
        capabilities array<struct<
            capability_code: string, is_editable_by_admin: boolean, active: boolean, is_deleted: boolean,
            display_order: int, updated_at: timestamp_ntz, updated_by: string>>,
        templates array<struct<
            template_id: string, name: string, language: string, content_type: string, parameter_format: string,
            external_id: string, active: boolean, is_deleted: boolean>>,
        components array<struct<
            component_id: string, template_id: string, component_type: string, component_format: string,
            text_content: string, sort_order: int, media: array<string>,
            examples: array<struct<parameter_name: string, example_value: string>>,
            buttons: array<struct<
                button_type: string, button_text: string, button_url: string, button_phone: string, sort_order: int>>>>
    """,
    # One row per customer (a shop). Its routes identify the stores that serve it and the portfolio it can order from.
    "customer_master": """
        customer_id string, tenant string, name string, legal_name string, phone1 string, phone2 string,
        phone3 string, active string, territory string, geo_node string, segment_node string, list_id string,
        alt_list_id string, address string, tax_id string,
        addresses array<struct<address: string, municipality: string, province: string, active: string>>,
        routes array<struct<route_id: bigint, profile_id: bigint, store: string>>
    """,
    # Geography and segment hierarchies used for promotion targeting. Root nodes have no parent.
    "hierarchy_nodes": "node_id string, tenant string, parent_id string, status int",
    # One row per SKU, with its net prices by price list and unit, and the portfolios (``profiles``) that include it.
    "products": """
        sku string, tenant string, name string, category_id string, brand_id string, unit_id string, active string,
        prices array<struct<list_id: string, unit_id: string, price: decimal(18,4), factor: decimal(18,4)>>,
        images array<struct<url: string, active: string>>,
        profiles array<bigint>
    """,
    # One row per lot. Identical rows are separate lots, not duplicates.
    "inventory": "store string, tenant string, sku string, qty decimal(18,4)",
    # Tiers define the quantity or amount thresholds, benefits the rewards, and assignments the eligible customers.
    "promotions": """
        promo_id string, tenant string, name string, description string, public_description string,
        start_date date, end_date date, status int, territory string, customer_id string, skus array<string>,
        tiers array<struct<
            tier_id: bigint, min_value: decimal(18,4), max_value: decimal(18,4), per_each: decimal(18,4),
            is_monetary: boolean>>,
        benefits array<struct<tier_id: bigint, kind: int, pct: decimal(9,4), bonus_sku: string, free_qty: int>>,
        assignments array<struct<
            assignment_id: bigint, status: int, targets: array<struct<node_id: string, kind: int>>>>
    """,
    # ``tx_no`` is not unique across a store's registers. Status ``A`` marks a voided invoice.
    "invoices": """
        tx_no bigint, tenant string, store string, register string, customer_id string, issued_at timestamp_ntz,
        status string
    """,
    # Identical rows are separate sales, not duplicates. A negative quantity is a return.
    "invoice_lines": """
        tx_no bigint, tenant string, store string, register string, sku string, qty decimal(18,4),
        price decimal(18,4), description string, status string
    """,
    # Cart headers. ``choices`` holds the promotions selected by the customer.
    "carts": """
        cart_id string, tenant string, customer_id string, store string, warehouse string, status string,
        subtotal decimal(18,4), discounts_total decimal(18,4), total decimal(18,4), created_at timestamp_ntz,
        updated_at timestamp_ntz, expires_at timestamp_ntz, delivery_at timestamp_ntz, list_id string,
        address string, tax_id string, choices array<struct<sku: string, promo_id: string>>
    """,
    # SALE lines and the BONUS lines they earned. Each line inherits its tenant from its cart.
    "cart_lines": """
        cart_id string, line_id bigint, sku string, line_type string, qty decimal(18,4), unit_price decimal(18,4),
        line_subtotal decimal(18,4), line_discounts decimal(18,4), line_total decimal(18,4),
        bonus_origin_line bigint, updated_at timestamp_ntz
    """,
    # Discount ledger, written by repricing. One row per discounted line.
    "cart_discounts": """
        cart_id string, line_id bigint, discount_seq int, promo_id string, pct decimal(9,4), amount decimal(18,4),
        note string, state string
    """,
    # Amounts that overflowed during repricing. One row per line, or per cart header when ``line_id`` is null.
    "cart_overflows": "cart_id string, line_id bigint, reason string",
    # Free-text questions. ``faq_label`` is the matching FAQ question, or ``none``.
    "faq_questions": "question_id bigint, asked_at timestamp_ntz, tenant string, input_text string, faq_label string",
    # Raw webhook events, ordered by ``event_id``, with the image and audio model responses and a training label.
    "chat_events": """
        event_id bigint, received_at timestamp_ntz, payload string, image_response string, audio_response string,
        intent_label string
    """,
    # Requests from the assistant and the back office, ordered by ``call_id``. Unused arguments are null.
    "tool_calls": """
        call_id bigint, called_at timestamp_ntz, tool string, tenant string, customer_id string, store string,
        input_text string, page string, cart_id string, line_id bigint, sku string, qty decimal(18,4),
        unit_price decimal(18,4), add_all boolean, promo_id string, list_id string, status string,
        expires_at timestamp_ntz,
        amounts struct<subtotal: decimal(18,4), discounts: decimal(18,4), total: decimal(18,4)>,
        handoff struct<phone: string, message_id: string, customer_name: string, contact_reason: string>,
        setup struct<
            profile_id: bigint, geo_node: string, segment_node: string, kind: int, pct: decimal(9,4), free_qty: int,
            per_each: decimal(18,4), min_value: decimal(18,4), max_value: decimal(18,4)>
    """,
}

# A separate chat log for catalog browsing, with its own ``event_id`` sequence.
SCHEMAS["catalog_chats"] = SCHEMAS["chat_events"]

# Tables that are created by the jobs or absent from some deployments. They are read as empty until they exist.
OPTIONAL_TABLES = {"cart_discounts", "cart_overflows", "faq_questions", "catalog_chats"}
